SELECT sheet, count(*) AS findings, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM found
GROUP BY sheet
