-- uses: feed_gaps
SELECT min(gap_start) - 1 AS from_seq, max(gap_end) AS to_seq, count(*) AS n_gaps, sum(n_absent)::BIGINT AS n_absent,
       (to_seq - from_seq + 999) // 1000 AS max_calls
FROM feed_gaps GROUP BY gap_start - (gap_start % 1000 + 1000) % 1000
