SELECT * REPLACE (
         nullif(username, '') AS username, nullif(activity_id, '') AS activity_id,
         nullif(location, '') AS location, nullif(purpose, '') AS purpose,
         nullif(charging_material, '') AS charging_material,
         nullif(methane_compensation, '') AS methane_compensation, nullif(notes, '') AS notes)
FROM cleaned_applications
