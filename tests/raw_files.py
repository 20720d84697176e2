"""A minimal raw dataset in the source file formats. All data, including the malformed lines, is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from watchmart.sources.schemas import SEARCH_EVENT

VIEW_HEADER = "user,contentName,screenName,TotalView\n"
TEXT_FILES = {
    "user_registrations/users.csv": ',log_user_id,created_date\r\n0, u1 ,2021-01-01\r\nx,NULL,""\r\n',
    "keyword_mapping/labels.json": '{"keyword":"tango","category_std":"Music","score":1}\n{"keyword":""}\n{}\n',
    "views_april/4.csv": VIEW_HEADER + 'u1,"A, ""b""\rc\\",Home,3\n',
    "views_may/5.csv": VIEW_HEADER + "u2,Đêm,,2.5\n,,,\n",
    "views_june/6.csv": VIEW_HEADER,
    "log_content/20220401.json": (
        '{"_id":"a","_source":{"Contract":"C1","Mac":"AA","AppName":"VOD","TotalDuration":60}}\n \t\n{"_id":"cut\n'
    ),
    "log_content/19990101/late 220402.json": '{"_id":7,"_source":{"Contract":0,"TotalDuration":"n/a"}}',
    "log_content/notes.txt": "not a viewing file\n",
}


def write_searches(path: Path, *events: tuple) -> None:
    """Write search events to a Parquet file. Each tuple supplies the leading columns of the SEARCH_EVENT schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SEARCH_EVENT.names, event)) for event in events]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SEARCH_EVENT)), path)


def write_raw_files(root: Path) -> Path:
    for relative_path, content in TEXT_FILES.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content.encode())
    (root / "user_contracts").mkdir()
    contracts = pa.table({"contract": ["C1"], "user_id": ["u1"], "mac": ["AA"]})
    pq.write_table(contracts, root / "user_contracts/all.parquet")
    write_searches(
        root / "log_search/20220601/a.parquet",
        ("e1", "2022-06-01 10:00:00", "u1", "tango"),
    )
    write_searches(
        root / "log_search/late/day=30/b.parquet",
        ("e2", "2022-07-30 10:00:00", "u1", "polka"),
    )
    return root
