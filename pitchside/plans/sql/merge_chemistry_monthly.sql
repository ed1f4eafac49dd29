-- Each pair's chemistry before and after each month in which it met.
-- uses: chemistry_terms, first_headers
SELECT load_month, p1, p2, meetings, if(row_number() OVER months = 1, 'inserted', 'updated') AS merge_action,
    0.5 + sum(change) OVER months - change AS chemistry_before, 0.5 + sum(change) OVER months AS chemistry
FROM (
    SELECT date_trunc('month', make_timestamp(epoch_us(kickoff)))::DATE AS load_month, p1, p2,
        count(*) AS meetings, sum(term) AS change
    FROM chemistry_terms JOIN first_headers USING (match_id)
    GROUP BY ALL
)
WINDOW months AS (PARTITION BY p1, p2 ORDER BY load_month)
