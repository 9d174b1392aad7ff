"""Column names and types of every table that the library reads or stores."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Maps each source CSV header to its raw column name, in file order.
CSV_HEADER_TO_COLUMN = {
    "Provider ID": "provider_id",
    "Hospital Name": "hospital_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County Name": "county_name",
    "Phone Number": "phone_number",
    "Measure ID": "source_measure_id",
    "Question": "survey_question",
    "Answer Description": "answer_description",
    "Patient Survey Star Rating": "patient_survey_star_rating",
    "Patient Survey Star Rating Footnote": "patient_survey_star_rating_footnote",
    "Answer Percent": "answer_percent",
    "Answer Percent Footnote": "answer_percent_footnote",
    "Linear Mean Value": "linear_mean_value",
    "Number of Completed Surveys": "number_of_completed_surveys",
    "Number of Completed Surveys Footnote": "number_of_completed_surveys_footnote",
    "Survey Response Rate Percent": "survey_response_rate_percent",
    "Survey Response Rate Percent Footnote": "survey_response_rate_percent_footnote",
    "Measure Start Date": "measure_start_date",
    "Measure End Date": "measure_end_date",
    "Location": "location",
}
RAW_COLUMNS = tuple(CSV_HEADER_TO_COLUMN.values())

# Maps the ten score columns, in report order, to the label that identifies each topic's question.
TOPICS = {
    "nurse_score": "Nurse communication",
    "clean_score": "Cleanliness",
    "doctor_score": "Doctor communication",
    "staff_score": "Staff responsiveness",
    "quiet_score": "Quietness",
    "med_communication_score": "Communication about medicines",
    "discharge_score": "Discharge information",
    "care_transition_score": "Care transition",
    "overall_score": "Overall hospital rating",
    "recommend_score": "Recommend hospital",
}
SCORES = tuple(TOPICS)

# Target and feature columns of the expected-score model.
TARGET = "overall_score"
FEATURES = ("nurse_score", "doctor_score", "staff_score", "clean_score", "quiet_score")

SURVEYS = "number_of_completed_surveys"
RATE = "survey_response_rate_percent"
BACKFILLED_RATE = "survey_response_rate_float"
LINEAR_MEAN = "linear_mean_value"
ANSWER_PERCENT = "answer_percent"
STARS = "patient_survey_star_rating"
STAR_FOOTNOTE = "patient_survey_star_rating_footnote"
PERIOD = ("measure_start_date", "measure_end_date")

NUMBER_TYPES = {
    SURVEYS: LONG,
    RATE: DOUBLE,
    LINEAR_MEAN: DOUBLE,
    ANSWER_PERCENT: DOUBLE,
    STARS: INT,
}

_RAW_TYPES = dict.fromkeys(RAW_COLUMNS, TEXT)

RAW = schema_of(**_RAW_TYPES)
UPDATES = schema_of(
    update_id=LONG, submitted_at=TIMESTAMP, received_at=TIMESTAMP, **_RAW_TYPES
)
CSV_LINES = schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT)
HOSPITAL_SCORES = schema_of(
    hospital_id=LONG,
    hospital_name=TEXT,
    zip_code=TEXT,
    state=TEXT,
    **dict.fromkeys(SCORES, DOUBLE)
)

GEOGRAPHY = schema_of(
    country_id=LONG, country_name=TEXT, state=TEXT, city=TEXT, zip_code=TEXT
)
HOSPITAL = schema_of(
    hospital_id=LONG,
    provider_id=TEXT,
    country_id=LONG,
    hospital_name=TEXT,
    city=TEXT,
    location=TEXT,
)
MEASURE = schema_of(
    measure_id=LONG,
    source_measure_id=TEXT,
    measure_start_date=DATE,
    measure_end_date=DATE,
)
SURVEY = schema_of(
    survey_id=LONG,
    survey_question=TEXT,
    answer_description=TEXT,
    patient_survey_star_rating_footnote=TEXT,
)
FACT = schema_of(
    country_id=LONG,
    hospital_id=LONG,
    measure_id=LONG,
    survey_id=LONG,
    number_of_completed_surveys=LONG,
    number_of_completed_surveys_footnote=TEXT,
    survey_response_rate_percent=DOUBLE,
    survey_response_rate_percent_footnote=TEXT,
    linear_mean_value=DOUBLE,
    answer_percent=DOUBLE,
    patient_survey_star_rating=INT,
)
FACT_IDS = tuple(FACT.names[:4])
FACT_VALUES = tuple(FACT.names[4:])
TEXT_FACT = schema_of(
    **dict.fromkeys(FACT_IDS, LONG), **dict.fromkeys(FACT_VALUES, TEXT)
)
