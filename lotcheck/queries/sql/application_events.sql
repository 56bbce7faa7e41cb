SELECT row_id, activity_id,
       replace(replace(application_type, 'Application-', ''), 'Sale-', 'Sale: ') AS type_label,
       as_count(number_of_bags) AS number_of_bags, as_number(total_weight) AS total_weight,
       as_date(application_date) AS application_date,
       row_id NOT IN (SELECT row_id FROM invalid_application_types) AS is_valid
FROM biochar_application
