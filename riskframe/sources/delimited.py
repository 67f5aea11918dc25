"""Delimited text as it is delivered: a header line, a key column, and nothing lost on the way in.

An empty field is null and a quoted empty field is empty text.  Fields in double quotes may hold separators, doubled
quotes and line breaks; white space, backslashes and case are kept everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for an empty field while the text is parsed; it is no character of any script.
NULL_MARK = "\uffff"
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, key: str, separator: str = ",") -> DataFrame:
    """The rows of one file or a folder of files, with the columns of ``schema`` in its order.

    Columns are found by the names in the header, which every file has.  Whole-number columns other than ``key``
    become doubles, as missing values may turn up in any of them; text columns are marked as categorical in their
    metadata.  A value that does not fit its column's type stops the job.  As line breaks may stand inside a field, each
    file is read by one task: large tables should come in several files.
    """
    text = spark.read.csv(path, sep=separator, header=True, quote='"', escape='"', multiLine=True, lineSep="\n",
                          nullValue=NULL_MARK, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                          mode="FAILFAST", encoding="UTF-8")
    columns = []
    for field in schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            columns.append(column.alias(field.name, metadata={"categorical": True}))
        elif isinstance(field.dataType, WHOLE) and field.name != key:
            columns.append(column.cast("double").alias(field.name))
        else:
            columns.append(column.cast(field.dataType).alias(field.name))
    return text.select(*columns)
