"""Schemas of the four biochar sheets. Column names and order follow the field forms.

A production batch is packed into bags, and bags are scanned at an application or sale event.
"""

from lotcheck.schema import COUNT, DATE, NUMBER, TIME, Field, Sheet

_FORM_FIELDS = (Field("entry_time", TIME, alias="Timestamp"), Field("username"))

BATCHES = Sheet(
    name="biochar_production",
    cleaned_name="CLEANED_prod_batch",
    record_id="activity_id",
    fields=(
        *_FORM_FIELDS,
        Field("activity_id"),
        Field("biochar_amount_kg", NUMBER),
        Field("number_of_bags", COUNT),
        Field("carbon_content_pct", NUMBER, alias="carbon_content_%"),
        Field("feedstock_type"),
        Field("feedstock_amount", NUMBER),
        Field("fuel_amount", NUMBER),
        Field("feedstock_humidity"),
        Field("feedstock_size"),
        Field("co2e_persistent", NUMBER),
        Field("co2e_100", NUMBER),
        Field("ch4", NUMBER),
        Field("spc", NUMBER),
        Field("margin_of_safety", NUMBER),
        Field("electricity_emission", NUMBER),
        Field("actual_start_time"),
        Field("actual_finish_time"),
        Field("temp_1", NUMBER),
        Field("temp_2", NUMBER),
        Field("temp_3", NUMBER),
        Field("notes"),
    ),
)

BAGS = Sheet(
    name="bag_production",
    cleaned_name="CLEANED_bag_prod",
    record_id="bag_id",
    fields=(
        *_FORM_FIELDS,
        Field("bag_id"),
        Field("production_id"),
        Field("weight", NUMBER),
        Field("co2e_persistent", NUMBER),
        Field("co2e_100", NUMBER),
        Field("ch4", NUMBER),
        Field("spc", NUMBER),
        Field("margin_of_safety", NUMBER),
        Field("electricity_emission", NUMBER),
        Field("feedstock_type"),
    ),
)

EVENTS = Sheet(
    name="biochar_application",
    cleaned_name="CLEANED_app_batch",
    record_id="activity_id",
    fields=(
        *_FORM_FIELDS,
        Field("activity_id"),
        Field("application_type"),
        Field("total_weight", NUMBER),
        Field("application_date", DATE),
        Field("number_of_bags", COUNT),
        Field("location"),
        Field("purpose"),
        Field("charging_material"),
        Field("charging_amount", NUMBER),
        Field("co2e_persistent_exc_transport", NUMBER),
        Field("co2e_100_exc_transport", NUMBER),
        Field("ch4", NUMBER),
        Field("spc", NUMBER),
        Field("biomass_transport_emission", NUMBER),
        Field("biochar_transport_emission", NUMBER),
        Field("margin_of_safety", NUMBER),
        Field("emission_electricity", NUMBER),
        Field("methane_compensation"),
        Field("notes"),
    ),
)

SCANS = Sheet(
    name="bag_application",
    cleaned_name="CLEANED_bag_app",
    record_id="bag_id",
    fields=(
        *_FORM_FIELDS,
        Field("application_id"),
        Field("bag_id"),
        Field("production_id"),
        Field("bag_weight", NUMBER),
        Field("co2e_persistent_excl_transport", NUMBER),
        Field("co2e_100_excl_transport", NUMBER),
        Field("ch4", NUMBER),
        Field("spc", NUMBER),
        Field("biomass_emission_transport", NUMBER),
        Field("biochar_emission_transport", NUMBER),
        Field("margin_of_safety", NUMBER),
        Field("emission_electricity", NUMBER),
        Field("feedstock_type"),
    ),
)

SHEETS = (BATCHES, BAGS, EVENTS, SCANS)
SHEET_NAMES = tuple(sheet.name for sheet in SHEETS)

# Each sheet's biochar weight column, in kilograms.
WEIGHT_COLUMNS = {
    BATCHES: "biochar_amount_kg",
    BAGS: "weight",
    EVENTS: "total_weight",
    SCANS: "bag_weight",
}
