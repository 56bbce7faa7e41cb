WITH millionths AS (
  SELECT *, (biochar_amount_kg::DECIMAL(30,6) * 1000000)::HUGEINT AS made,
         nullif(feedstock_amount::DECIMAL(30,6) * 1000000, 0)::HUGEINT AS fed
  FROM cleaned_batches
)
SELECT *,
       sign(made) * sign(fed) * ((20000 * abs(made) + abs(fed)) // (2 * abs(fed))) AS hundredths,
       hundredths / 100 AS efficiency_pct,
       try_strptime(regexp_extract(activity_id, '^\d{6}'), '%y%m%d')::DATE AS batch_date,
       nullif(regexp_extract(username, 'operator\.\d+'), '') AS operator_tag,
       coalesce('Op ' || operator_tag[10:], '—') AS operator_label
FROM millionths
