-- uses: content_stats
SELECT contract, active_days, field_name, duration
FROM content_stats
UNPIVOT INCLUDE NULLS (duration FOR field_name IN (
    duration_truyen_hinh, duration_phim_truyen, duration_the_thao, duration_thieu_nhi, duration_giai_tri
))
