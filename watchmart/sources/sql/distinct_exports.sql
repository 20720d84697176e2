SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    make_timestamp(epoch_us(exported_at)) AS exported_at
)
FROM contract_exports
