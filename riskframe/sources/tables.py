"""Declared schemas of the project's tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over the files and fixes
the types that downstream jobs rely on (timestamps are read as ``timestamp``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CREDIT_COUNTS = ("delinq_2yrs", "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util",
                 "total_acc", "mths_since_last_delinq", "mths_since_last_record",
                 "collections_12_mths", "acc_now_delinq", "mort_acc")

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))

SCHEMAS: dict[str, T.StructType] = {
    "merchant_edges": _schema(
        ("entity_id", _L), ("entity_type", _S), ("source", _S), ("source_row_id", _L),
        ("attr_type", _S), ("attr_subtype", _S), ("attr_value", _S),
        ("start_ts", _TS), ("end_ts", _TS), ("modified_ts", _TS)),
    "merchant_status": _schema(
        ("entity_id", _L), ("entity_type", _S), ("status", _S),
        ("valid_from", _TS), ("valid_to", _TS)),
    "stop_values": _schema(("attr_type", _S), ("attr_subtype", _S), ("attr_value", _S)),
    "link_spine": _schema(("entity_id", _L), ("as_of", _TS)),
    "loan_apps": _schema(
        ("app_id", _L), ("term", _S), ("grade", _S), ("sub_grade", _S), ("emp_length", _S),
        ("emp_title", _S), ("home_ownership", _S), ("purpose", _S), ("addr_state", _S),
        ("earliest_cr_line", _S), ("issue_d", _TS), ("loan_amount", _S),
        ("annual_inc", _D), ("dti", _D), ("installment", _D), ("int_rate", _D),
        ("tot_hi_cred_lim", _D), ("total_rev_hi_lim", _D), ("tot_cur_bal", _D),
        *[(c, _D) for c in CREDIT_COUNTS],
        ("policy_code", _I), ("loan_desc", _S), ("loan_status", _S), ("bad_loan", _I),
        ("loss_amount", _D)),
    "card_txns": _schema(
        ("txn_id", _L), ("time_s", _D), *[(c, _D) for c in COMPONENTS], ("amount", _D),
        ("class", _I)),
    "score_reps": _schema(("row_no", _L), ("replicate", _I), ("pred", _D), ("actual", _D)),
    "model_scores": _schema(
        ("score_id", _L), ("model", _S), ("case_id", _L), ("fold", _I), ("obs", _S),
        ("pred", _S), ("p_pos", _D), ("p_neg", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema; ``columns`` prunes the scan."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
