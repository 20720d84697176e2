SELECT label, unnest(names) AS app_name
FROM (VALUES
    ('Truyen Hinh', ['CHANNEL', 'DSHD', 'KPLUS', 'KPlus']),
    ('Phim Truyen', ['VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET']),
    ('The Thao', ['SPORT']),
    ('Thieu Nhi', ['CHILD']),
    ('Giai Tri', ['RELAX'])
) AS content_types(label, names)
