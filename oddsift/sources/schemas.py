"""The declared columns of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_ddl(schema: StructType) -> str:
    """A schema as text. Unlike ``StructType.toDDL``, this needs no session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


_ADDRESS_FIELDS = dict(
    address_line1=_TEXT, address_line2=_TEXT, city=_TEXT, state=_TEXT, postal_code=_TEXT
)

CLAIMS = _build_schema(
    transaction_id=_TEXT,
    txn_date_time=_TIME,
    customer_id=_TEXT,
    policy_number=_TEXT,
    policy_eff_dt=_DATE,
    loss_dt=_DATE,
    report_dt=_DATE,
    insurance_type=_TEXT,
    premium_amount=_MONEY,
    claim_amount=_MONEY,
    customer_name=_TEXT,
    **_ADDRESS_FIELDS,
    ssn=_TEXT,
    marital_status=_TEXT,
    age=_INT,
    tenure=_INT,
    employment_status=_TEXT,
    no_of_family_members=_INT,
    risk_segmentation=_TEXT,
    house_type=_TEXT,
    social_class=_TEXT,
    routing_number=_TEXT,
    acct_number=_TEXT,
    customer_education_level=_TEXT,
    claim_status=_TEXT,
    incident_severity=_TEXT,
    authority_contacted=_TEXT,
    any_injury=_INT,
    police_report_available=_INT,
    incident_state=_TEXT,
    incident_city=_TEXT,
    incident_hour_of_the_day=_INT,
    agent_id=_TEXT,
    vendor_id=_TEXT,
)

AGENTS = _build_schema(
    agent_id=_TEXT,
    agent_name=_TEXT,
    date_of_joining=_DATE,
    **_ADDRESS_FIELDS,
    emp_routing_number=_TEXT,
    emp_acct_number=_TEXT,
)

VENDORS = _build_schema(vendor_id=_TEXT, vendor_name=_TEXT, **_ADDRESS_FIELDS)

CLAIM_FEED = _build_schema(
    feed_id=_LONG, received_at=_TIME, **dict.fromkeys(CLAIMS.names, _TEXT)
)

CLAIM_FILES = _build_schema(file_id=_LONG, file_name=_TEXT, csv_text=_TEXT)

PAYMENTS = _build_schema(
    transaction_id=_TEXT,
    txn_datetime=_TIME,
    account_id=_TEXT,
    merchant_category=_TEXT,
    transaction_amount=_DOUBLE,
    card_country=_TEXT,
    merchant_country=_TEXT,
    is_synthetic_anomaly=_INT,
    posted_at=_TIME,
)

SETTLEMENTS = _build_schema(
    settlement_id=_TEXT,
    fund_id=_TEXT,
    instrument_type=_TEXT,
    counterparty_id=_TEXT,
    counterparty_risk_rating=_TEXT,
    trade_date=_DATE,
    settlement_date=_DATE,
    settlement_amount=_DOUBLE,
    fund_base_currency=_TEXT,
    settlement_currency=_TEXT,
    is_synthetic_anomaly=_INT,
    posted_at=_TIME,
)

TRANSFERS = _build_schema(
    transfer_id=_TEXT,
    txn_datetime=_TIME,
    account_id=_TEXT,
    account_opened_dt=_DATE,
    customer_risk_rating=_TEXT,
    transaction_type=_TEXT,
    transaction_amount=_DOUBLE,
    counterparty_country=_TEXT,
    posted_at=_TIME,
)

JURISDICTIONS = _build_schema(
    country_code=_TEXT, risk_score=_INT, is_high_risk=BooleanType()
)

SOURCE_TABLES = {
    "insurance_claims": CLAIMS,
    "agents": AGENTS,
    "service_vendors": VENDORS,
    "claim_feed": CLAIM_FEED,
    "claim_files": CLAIM_FILES,
    "payments": PAYMENTS,
    "settlements": SETTLEMENTS,
    "bank_transfers": TRANSFERS,
    "jurisdictions": JURISDICTIONS,
}

# The dates and numbers that are never null, in whichever source table has them.
REQUIRED_COLUMNS = (
    "txn_date_time",
    "policy_eff_dt",
    "loss_dt",
    "report_dt",
    "premium_amount",
    "claim_amount",
    "date_of_joining",
    "feed_id",
    "received_at",
    "file_id",
    "txn_datetime",
    "trade_date",
    "is_synthetic_anomaly",
    "posted_at",
    "is_high_risk",
)
