"""Explicit schemas for the tables and files the jobs read and write. No schema is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
FLOAT = FloatType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by nullable ``columns``, in order."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _settings_schema(width_type: DataType) -> StructType:
    return build_schema(
        interval_width=width_type,
        growth=STRING,
        daily_seasonality=BOOLEAN,
        weekly_seasonality=BOOLEAN,
        seasonality_mode=STRING,
        yearly_seasonality=BOOLEAN,
    )


SERIES = build_schema(store=BIGINT, item=BIGINT)

SALES = build_schema(date=DATE, store=BIGINT, item=BIGINT, sales=INT)
SALES_FEED = build_schema(SALES, received_at=TIMESTAMP)
DAILY_TOTALS = build_schema(SERIES, ds=DATE, y=BIGINT, n_records=BIGINT)

UPLOADS = build_schema(
    upload_id=BIGINT,
    dataset=STRING,
    file_name=STRING,
    uploaded_at=TIMESTAMP,
    content=STRING,
)

# CSV datasets accepted into the data lake. Fields are matched by position.
CSV_DATASETS = {
    "train": SALES,
    "test": build_schema(id=BIGINT, date=DATE, store=BIGINT, item=BIGINT),
    "sample_submission": build_schema(id=BIGINT, sales=INT),
}

FORECASTS = build_schema(
    build_schema(ds=DATE),
    SERIES,
    build_schema(y=FLOAT, yhat=FLOAT, yhat_upper=FLOAT, yhat_lower=FLOAT),
    _settings_schema(FLOAT),
    training_date=DATE,
)

LATEST_FORECASTS = build_schema(
    SERIES,
    ds=DATE,
    training_date=DATE,
    yhat=FLOAT,
    yhat_lower=FLOAT,
    yhat_upper=FLOAT,
    runs=ArrayType(DATE),
)

ALERTS = build_schema(
    SERIES,
    ds=DATE,
    y=BIGINT,
    training_date=DATE,
    yhat_lower=FLOAT,
    yhat_upper=FLOAT,
    side=STRING,
)
HORIZON = build_schema(
    SERIES, ds=DATE, yhat=DOUBLE, yhat_lower=DOUBLE, yhat_upper=DOUBLE
)

EVALUATION = build_schema(
    build_schema(training_date=DATE), SERIES, mae=FLOAT, mse=FLOAT, rmse=FLOAT
)
SERVING_ACCURACY = build_schema(
    SERIES, model_id=BIGINT, n_days=BIGINT, bias=DOUBLE, mae=DOUBLE, rmse=DOUBLE
)

COEFFICIENTS = build_schema(
    ds_min=DATE,
    ds_max=DATE,
    y_scale=DOUBLE,
    k=DOUBLE,
    m=DOUBLE,
    sigma=DOUBLE,
    changepoints=DOUBLE_ARRAY,
    deltas=DOUBLE_ARRAY,
    weekly=DOUBLE_ARRAY,
    yearly=DOUBLE_ARRAY,
)
MODEL = build_schema(COEFFICIENTS, _settings_schema(DOUBLE))
MODELS = build_schema(build_schema(model_id=BIGINT, training_date=DATE), SERIES, MODEL)
TRAINED_MODELS = build_schema(MODELS, n_days=BIGINT, status=STRING, input_hash=BIGINT)
MODEL_FILES = build_schema(
    file_id=BIGINT, file_name=STRING, modified_at=TIMESTAMP, content=BinaryType()
)

REQUESTS = build_schema(
    request_id=BIGINT, received_at=TIMESTAMP, date=STRING, store=BIGINT, item=BIGINT
)
FORM_POSTS = build_schema(post_id=BIGINT, received_at=TIMESTAMP, body=STRING)
SCORED_REQUESTS = build_schema(
    build_schema(request_id=BIGINT),
    SERIES,
    ds=DATE,
    model_id=BIGINT,
    status=STRING,
    yhat=DOUBLE,
    yhat_lower=DOUBLE,
    yhat_upper=DOUBLE,
)

RUN_LOG = build_schema(
    experiment=STRING,
    training_date=DATE,
    run_name=STRING,
    kind=STRING,
    name=STRING,
    metric_value=DOUBLE,
    param_value=STRING,
)

TRACKED_RUNS = build_schema(
    run_id=BIGINT,
    experiment=STRING,
    run_name=STRING,
    started_at=TIMESTAMP,
    status=STRING,
    metrics=ArrayType(build_schema(name=STRING, value=DOUBLE)),
    params=ArrayType(build_schema(name=STRING, value=STRING)),
)
