"""Product classification levels, derived from prefixes of the product code."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def chapter_code(code: Column | str = "k") -> Column:
    """Return the chapter (broad product category): the first two characters of the code."""
    return F.substring(code, 1, 2).alias("chapter")


def heading(code: Column | str = "k") -> Column:
    """Return the heading (group within a chapter): the first four characters of the code."""
    return F.substring(code, 1, 4).alias("heading")
