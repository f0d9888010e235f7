-- uses: every_copy
SELECT seq + 1 AS gap_start, next_seq - 1 AS gap_end, next_seq - seq - 1 AS n_absent
FROM (SELECT seq, lead(seq) OVER (ORDER BY seq) AS next_seq FROM every_copy WHERE seq IS NOT NULL)
WHERE next_seq - 1 > seq
