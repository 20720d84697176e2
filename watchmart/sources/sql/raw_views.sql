SELECT *, 4::BIGINT AS report_month FROM views_april
UNION ALL SELECT *, 5 FROM views_may
UNION ALL SELECT *, 6 FROM views_june
