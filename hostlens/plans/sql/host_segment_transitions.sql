-- uses: segment_interval_coalescing
SELECT strftime(later.start_date, '%Y-%m') AS month, earlier.user_segment_daily AS from_segment,
       later.user_segment_daily AS to_segment, count(DISTINCT id) AS moved_hosts
FROM segment_interval_coalescing AS later JOIN segment_interval_coalescing AS earlier USING (id)
WHERE from_segment <> to_segment
  AND earlier.start_date = (SELECT max(start_date) FROM segment_interval_coalescing AS own
                            WHERE own.id = later.id AND own.start_date < later.start_date)
GROUP BY ALL
