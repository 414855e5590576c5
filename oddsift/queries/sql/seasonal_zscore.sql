WITH s AS (
    SELECT settlement_id, instrument_type, month(trade_date) AS season,
        CASE WHEN instrument_type IS NOT NULL THEN settlement_amount END AS x
    FROM ${distinct_settlements}
), scored AS (
    SELECT settlement_id, season,
        coalesce((x - avg(x) OVER all_year) / nullif(stddev_samp(x) OVER all_year, 0), 0) AS plain_z,
        coalesce((x - avg(x) OVER in_season) / nullif(stddev_samp(x) OVER in_season, 0), 0) AS seasonal_z
    FROM s
    WINDOW all_year AS (PARTITION BY instrument_type), in_season AS (PARTITION BY instrument_type, season)
)
SELECT *,
    ['neither', 'plain_only', 'seasonal_only', 'both'][1 + (abs(plain_z) > 3)::INT + 2 * (abs(seasonal_z) > 3)::INT]
        AS verdict
FROM scored
