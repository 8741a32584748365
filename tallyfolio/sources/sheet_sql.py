"""Query the ledger in SQL using the header names that users know from their trade sheets."""

from pyspark.sql import DataFrame

from tallyfolio.sources.schemas import SHEET_HEADINGS

LEDGER_VIEW = "ledger_sheet"

# Holdings computed from the raw ledger, before any cleaning.
LEDGER_HOLDINGS_SQL = f"""
    SELECT `Ticker` AS ticker, `Currency code` AS currency_code,
           count(*) AS trades, sum(`Amount + for buy - for sell`) AS net_amount
    FROM {LEDGER_VIEW}
    WHERE `Ticker` IS NOT NULL AND `Currency code` IS NOT NULL
      AND abs(`Amount + for buy - for sell`) < double('infinity')
    GROUP BY ALL
    HAVING net_amount > 1e-9
"""


def with_sheet_headings(ledger: DataFrame) -> DataFrame:
    """Rename the raw ledger columns to their sheet header names. Parquet stores these names unchanged."""
    return ledger.select(*SHEET_HEADINGS).toDF(*SHEET_HEADINGS.values())


def query_sheet(sheet: DataFrame, statement: str) -> DataFrame:
    """Register the sheet as the ``ledger_sheet`` temporary view and run a Spark SQL statement."""
    sheet.createOrReplaceTempView(LEDGER_VIEW)
    return sheet.sparkSession.sql(statement)
