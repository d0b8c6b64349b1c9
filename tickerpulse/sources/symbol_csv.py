"""Read and write the symbol list as a CSV file with a header."""

from pyspark.sql import DataFrame, SparkSession

# Quotation marks inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_symbols(symbols: DataFrame, path: str) -> None:
    symbols.write.options(**_CSV_OPTIONS, quoteAll="true").csv(path)


def read_symbols(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load the symbol list from a DataFrame, or from a CSV file with every column read as a string."""
    if isinstance(source, DataFrame):
        symbols = source
    else:
        symbols = spark.read.options(**_CSV_OPTIONS, multiLine="true").csv(source)
    if "symbol" not in symbols.columns:
        raise ValueError(
            f"the symbol list needs a column 'symbol', but has only {symbols.columns}"
        )
    return symbols
