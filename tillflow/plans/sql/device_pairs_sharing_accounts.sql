WITH links AS (SELECT *, count(*) OVER (PARTITION BY mid) AS accounts FROM claim_links)
SELECT a.mid AS mid_a, b.mid AS mid_b, count(*) AS shared_accounts, a.accounts AS accounts_a,
    b.accounts AS accounts_b, count(*) / (a.accounts + b.accounts - count(*)) AS overlap
FROM links a
JOIN links b ON b.uid = a.uid AND a.mid < b.mid
GROUP BY a.mid, b.mid, a.accounts, b.accounts
HAVING shared_accounts >= 2
