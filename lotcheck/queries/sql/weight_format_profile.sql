SELECT weight AS raw_weight, count(*) AS occurrences,
       (SELECT min(as_number(weight)) FROM bag_production) AS min_weight
FROM bag_production
WHERE contains(weight, ',')
GROUP BY weight
