WITH priced AS (SELECT *, CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS amount FROM orders)
SELECT o_orderkey,
    (epoch_us(o_orderdate) - min(epoch_us(o_orderdate)) OVER ()) // 86400000000 AS days_since_start,
    coalesce(amount / (SELECT nullif(avg(amount), 0) FROM priced WHERE o_custkey = own.o_custkey), 1) AS amount_ratio,
    (
        SELECT nullif(count(*), 0) FROM priced
        WHERE o_custkey = own.o_custkey AND o_orderdate > own.o_orderdate - INTERVAL 30 DAY
            AND (o_orderdate < own.o_orderdate OR o_orderdate = own.o_orderdate AND o_orderkey <= own.o_orderkey)
    ) AS order_count_30d,
    list_position(['1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'], o_orderpriority) AS priority_score
FROM priced AS own
