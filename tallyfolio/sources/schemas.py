"""Input table names and schemas. Every field is nullable so that invalid rows reach the data quality checks."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_TRADES = "raw_transactions"
RAW_PRICES = "raw_asset_prices"
RAW_RATES = "raw_currency_exchange_price"
RAW_METADATA = "raw_asset_metadatas"
RAW_TABLES = (RAW_TRADES, RAW_PRICES, RAW_RATES, RAW_METADATA)

TRADE_INBOX = "trade_inbox"
PRICE_RESPONSES = "price_responses"
METADATA_RESPONSES = "metadata_responses"
FX_RESPONSES = "fx_responses"
RESPONSE_TABLES = (PRICE_RESPONSES, METADATA_RESPONSES, FX_RESPONSES)
LANDED_TABLES = (TRADE_INBOX, *RESPONSE_TABLES)

SHARE_SPLITS = "share_splits"

# Maps each ledger column to its header name in a trade sheet.
SHEET_HEADINGS = {
    "trade_date": "Date YYYY-MM-DD",
    "ticker": "Ticker",
    "trade_price": "Trade price use dot for decimal",
    "currency_code": "Currency code",
    "amount": "Amount + for buy - for sell",
}

_TEXT = StringType()
_NUMBER = DoubleType()
_UTC_TIME = TimestampNTZType()
_ID = _COUNT = LongType()


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    RAW_TRADES: _schema(
        trade_date=_TEXT,
        ticker=_TEXT,
        trade_price=_NUMBER,
        currency_code=_TEXT,
        amount=_NUMBER,
    ),
    RAW_PRICES: _schema(dates=_TEXT, tickers=_TEXT, price=_TEXT),
    RAW_RATES: _schema(dates=_TEXT, currency_code=_TEXT, rate=_NUMBER),
    RAW_METADATA: _schema(tickers=_TEXT, asset_name=_TEXT, exchange_code=_TEXT),
    TRADE_INBOX: _schema(file_id=_ID, received_at=_UTC_TIME, content=_TEXT),
    PRICE_RESPONSES: _schema(
        response_id=_ID, fetched_at=_UTC_TIME, ticker=_TEXT, payload=_TEXT
    ),
    METADATA_RESPONSES: _schema(
        response_id=_ID, fetched_at=_UTC_TIME, ticker=_TEXT, payload=_TEXT
    ),
    FX_RESPONSES: _schema(response_id=_ID, fetched_at=_UTC_TIME, payload=_TEXT),
    SHARE_SPLITS: _schema(
        split_id=_ID,
        announced_at=_UTC_TIME,
        ticker=_TEXT,
        effective_date=_TEXT,
        new_shares=_COUNT,
        old_shares=_COUNT,
    ),
}

# A trade parsed from an inbox sheet: its source file ID and line number, plus the ledger columns.
SHEET_TRADES_SCHEMA = StructType(
    [*_schema(file_id=_ID, line_no=IntegerType()), *SCHEMAS[RAW_TRADES]]
)

# A delivery read incrementally from a sheet, with the sheet's path and header and its size and digest at read time.
SHEET_READINGS_SCHEMA = StructType(
    [
        *SCHEMAS[TRADE_INBOX],
        *_schema(reading=_ID, path=_TEXT, header=_TEXT, size=_COUNT, digest=_TEXT),
    ]
)
