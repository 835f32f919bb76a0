"""CSV export: one folder with a header, NA for missing values, in a stated order.

The exported rows are fixed before they are written and returned as they are.
Reading the files back could not tell a text `NA` from a missing value, or an
empty text from none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators.ordering import row_numbers
from gradewise.session import materialize

# Values are written exactly: no trimming (a padded key is data), NA for NULL,
# and an empty string stays a quoted empty string.
CSV_OPTIONS = {"header": "true", "nullValue": "NA", "escape": '"', "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, order, columns, number_rows: bool = False) -> DataFrame:
    """Write `columns` of `df` to a CSV folder at `path`, sorted by `order` when given.

    With number_rows, a 1-based `row_number` (position in the file) is added
    first; it is computed with a distributed running count, not a global window.
    Part files are written in sort order, so concatenating them in name order
    gives the file.
    """
    out = df
    if number_rows:
        out = row_numbers(out, order, "row_number")
        out = out.select(*columns).orderBy("row_number")
    elif order:
        out = out.orderBy(*order).select(*columns)
    else:
        out = out.select(*columns)
    out = materialize(out)
    out.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return out
