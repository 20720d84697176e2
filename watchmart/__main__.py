from watchmart.cli import main

raise SystemExit(main())
