"""Names of the target variables, the models and the weather provider's fields."""

# Target variables and model families, in the order they appear in responses.
VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
)
MODELS = ("Random_Forest", "Linear_Regression", "GBT")

# A measure is one model's prediction of one variable. File headers use mixed case, and table
# columns use lower case.
MEASURE_HEADERS = tuple(
    f"{variable}_{model}" for variable in VARIABLES for model in MODELS
)
MEASURES = tuple(header.lower() for header in MEASURE_HEADERS)

# Predictions are looked up by exact string match on these two columns.
PREDICTION_KEY = ("province", "datetime")

# The columns that identify one call to the provider.
CALL_SPEC_COLUMNS = (
    "endpoint",
    "interval_name",
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "forecast_days",
    "past_days",
)

# Minimum precipitation for an hour to be classified as wet.
WET_HOUR_THRESHOLD_MM = 0.1


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Provider fields for each interval. Payloads have no field names, so values map by position.
FIELDS = {
    "daily": _split_names("""
        weather_code temperature_2m_max temperature_2m_min apparent_temperature_max
        apparent_temperature_min sunset sunrise daylight_duration sunshine_duration uv_index_max
        uv_index_clear_sky_max precipitation_probability_max precipitation_hours precipitation_sum
        snowfall_sum showers_sum rain_sum wind_speed_10m_max wind_gusts_10m_max
        wind_direction_10m_dominant shortwave_radiation_sum et0_fao_evapotranspiration
    """),
    "hourly": _split_names("""
        temperature_2m relative_humidity_2m dew_point_2m apparent_temperature
        precipitation_probability precipitation rain showers snowfall snow_depth
        vapour_pressure_deficit et0_fao_evapotranspiration evapotranspiration visibility
        cloud_cover_high cloud_cover_mid cloud_cover_low cloud_cover pressure_msl weather_code
        surface_pressure wind_speed_10m wind_speed_80m wind_speed_120m wind_speed_180m
        wind_direction_10m wind_direction_80m wind_direction_120m wind_direction_180m
        wind_gusts_10m temperature_80m temperature_120m temperature_180m soil_moisture_27_to_81cm
        soil_moisture_9_to_27cm soil_moisture_3_to_9cm soil_moisture_1_to_3cm
        soil_temperature_54cm soil_moisture_0_to_1cm soil_temperature_18cm soil_temperature_6cm
        soil_temperature_0cm
    """),
    "minutely_15": _split_names("""
        temperature_2m relative_humidity_2m dew_point_2m apparent_temperature precipitation
        shortwave_radiation direct_radiation diffuse_radiation direct_normal_irradiance
        global_tilted_irradiance terrestrial_radiation terrestrial_radiation_instant
        global_tilted_irradiance_instant direct_normal_irradiance_instant
        diffuse_radiation_instant shortwave_radiation_instant sunshine_duration
        freezing_level_height snowfall rain snowfall_height direct_radiation_instant
        wind_direction_80m wind_direction_10m wind_speed_80m wind_speed_10m weather_code is_day
        lightning_potential visibility wind_gusts_10m cape
    """),
    "current": _split_names("""
        relative_humidity_2m temperature_2m is_day apparent_temperature snowfall showers rain
        precipitation surface_pressure pressure_msl cloud_cover weather_code wind_speed_10m
        wind_direction_10m wind_gusts_10m
    """),
}
INTERVALS = tuple(FIELDS)

# Daily fields that hold epoch seconds instead of measurements.
SUN_TIME_FIELDS = ("sunset", "sunrise")

# Hourly fields retained in the stored history.
READING_FIELDS = _split_names("""
    temperature_2m relative_humidity_2m dew_point_2m apparent_temperature precipitation rain
    showers cloud_cover pressure_msl weather_code wind_speed_10m wind_direction_10m wind_gusts_10m
    et0_fao_evapotranspiration
""")
