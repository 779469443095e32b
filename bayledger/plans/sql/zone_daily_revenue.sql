-- uses: zoned_facts, first_reports
SELECT zone_name, event_date,
       count(*) FILTER (payment_amount > 0) AS payments,
       coalesce(sum(payment_amount) FILTER (payment_amount > 0), 0) AS revenue,
       count(*) FILTER (payment_amount < 0) AS refunds,
       coalesce(sum(-payment_amount) FILTER (payment_amount < 0), 0) AS refunded,
       revenue / total_capacity AS revenue_per_space
FROM zoned_facts SEMI JOIN first_reports USING (src_order)
WHERE isfinite(payment_amount) AND payment_amount <> 0
GROUP BY zone_name, event_date, total_capacity
