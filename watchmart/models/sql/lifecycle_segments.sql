-- uses: user_spine, contract_rollup, loyalty_metrics
SELECT
    user_id,
    total_contracts IS NOT NULL AS is_subscriber,
    if(
        is_subscriber,
        if(recency <= 7, 'VVIP - Active', if(recency > 30, 'Subscriber - At Risk', 'Subscriber - Healthy')),
        if(total_active_days >= 10, 'Loyal Guest', if(recency <= 7, 'Active Guest', 'Casual Guest'))
    ) AS customer_lifecycle_segment
FROM user_spine
LEFT JOIN contract_rollup USING (user_id)
LEFT JOIN (SELECT *, days_since_last_activity AS recency FROM loyalty_metrics) USING (user_id)
