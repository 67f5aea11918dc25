"""Point-in-time link features between merchants that share attribute values.

The job answers, for each observation (entity ``s``, time ``t``) of a spine: how many other
entities shared an attribute value with ``s`` before ``t``, and what were those entities
like at ``t`` (status, kind of shared attributes, how close in time the shared attributes
began).  Links are one hop, so the graph is an edge list and the work is joins and
aggregates:

1. usable edges: allow-listed entity type, sources and attribute kinds, stop values removed,
   starts up to the spine's horizon;
2. one row per (entity, source row, attribute, value), copies merged;
3. one row per (entity, attribute, value) with its first start and its per-day starts;
4. values held by 2..999 entities (hub values such as gateways are pruned before any
   self-join, which bounds the fan-out of every join key);
5. seeds: spine rows joined to their entity's values started before ``t``;
6. matches: seeds joined to other holders of the same value started before ``t``;
7. one row per (s, t, linked entity) with per-attribute presence and velocity;
8. the linked entity's status at ``t`` and 55 flags; sums per spine row.

No step collects data to the driver; the horizon is a scalar subquery.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The 16 link attributes, named attr_type_attr_subtype (or attr_type alone).
ATTRIBUTES = (
    "address_business", "address_home", "address_mail", "bank_account", "name_trade",
    "name_legal", "device", "email", "taxid_business", "taxid_person", "ip",
    "phone_business", "phone_home", "owner", "owner_surname", "url",
)

# Sources whose edges are not trusted for linking.
EXCLUDED_SOURCES = ("marketing_list", "partner_feed")

# Attribute types whose stop-list key includes the subtype.
SUBTYPED_STOP_TYPES = ("bank", "taxid")

# Status classes of the linked entity.  "bad" is any fraud_* or declined_* code or one of
# the listed closures; the other classes are explicit code lists.
BAD_PREFIXES = ("fraud_", "declined_")
BAD_CODES = ("closed_credit", "closed_loss", "closed_collections")
FRAUD_CODES = (
    "fraud_application", "fraud_first_party", "fraud_third_party", "fraud_manual_decline",
    "fraud_auto_decline", "fraud_identity", "fraud_collusion", "fraud_bust_out",
    "fraud_chargeback", "fraud_laundering", "fraud_other",
)
DECLINE_CODES = (
    "declined_policy", "declined_kyc", "declined_risk", "declined_other",
    "declined_underwriting", "declined_credit", "fraud_manual_decline", "fraud_auto_decline",
)
CREDIT_CODES = ("closed_credit", "closed_loss", "closed_collections", "declined_credit")
# Single fraud codes that get their own feature.
FRAUD_SINGLE_CODES = ("fraud_application", "fraud_first_party", "fraud_third_party",
                      "fraud_manual_decline")


@dataclass(frozen=True)
class LinkConfig:
    entity_type: str = "merchant"
    excluded_sources: tuple[str, ...] = EXCLUDED_SOURCES
    allowed_sources: tuple[str, ...] | None = None
    attributes: tuple[str, ...] = ATTRIBUTES
    secondary_attribute: str = "owner_surname"
    min_entities: int = 2
    max_entities: int = 999
    degree: str = "horizon"  # or "as_of": a value links only while it has < 1000 holders
    velocity_days: tuple[int, int] = (15, 60)
    status_entity_type: str = "merchant"
    bad_prefixes: tuple[str, ...] = BAD_PREFIXES
    bad_codes: tuple[str, ...] = BAD_CODES
    fraud_codes: tuple[str, ...] = FRAUD_CODES
    decline_codes: tuple[str, ...] = DECLINE_CODES
    credit_codes: tuple[str, ...] = CREDIT_CODES
    fraud_single_codes: tuple[str, ...] = FRAUD_SINGLE_CODES
    extra: dict = field(default_factory=dict)


DEFAULT_CONFIG = LinkConfig()


HUB_SALTS = 64
EDGES_PER_TASK = 20_000


# ---------------------------------------------------------------------------
# Edge cleaning
# ---------------------------------------------------------------------------

def attribute_name(attr_type: Column, attr_subtype: Column) -> Column:
    """``type_subtype``, or ``type`` when the subtype is null, empty, the type or 'owner'."""
    plain = (attr_subtype.isNull() | (F.length(attr_subtype) == 0)
             | (attr_subtype == attr_type) | (attr_subtype == F.lit("owner")))
    return F.when(plain, attr_type).otherwise(F.concat(attr_type, F.lit("_"), attr_subtype))


def stop_subtype(attr_type: Column, attr_subtype: Column) -> Column:
    """The subtype part of the stop-list key: kept only for bank accounts and tax ids."""
    return F.when(attr_type.isin(*SUBTYPED_STOP_TYPES), attr_subtype)


def spine_horizon(spine: DataFrame) -> Column:
    """The latest observation time, as a scalar subquery evaluated once by Spark."""
    return spine.select(F.max("as_of")).scalar()


def usable_edges(edges: DataFrame, stop: DataFrame, horizon: Column | None = None,
                 config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Edges that may link: allow-listed, named, stop values removed, started by the horizon."""
    e = edges.where((F.col("entity_type") == config.entity_type) & F.col("attr_value").isNotNull())
    if config.allowed_sources is not None:
        e = e.where(F.col("source").isin(*config.allowed_sources))
    if config.excluded_sources:
        e = e.where(~F.col("source").isin(*config.excluded_sources))
    if horizon is not None:
        e = e.where(F.col("start_ts") <= horizon)
    e = e.select(
        "entity_id", "source_row_id", "attr_value", "start_ts", "end_ts", "modified_ts",
        attribute_name(F.col("attr_type"), F.col("attr_subtype")).alias("attribute"),
        F.col("attr_type").alias("stop_type"),
        stop_subtype(F.col("attr_type"), F.col("attr_subtype")).alias("stop_sub"),
    ).where(F.col("attribute").isin(*config.attributes))
    s = stop.select(
        F.col("attr_type").alias("s_type"),
        stop_subtype(F.col("attr_type"), F.col("attr_subtype")).alias("s_sub"),
        F.col("attr_value").alias("s_value"),
    ).where(F.col("s_value").isNotNull())
    cond = ((e.stop_type == s.s_type) & e.stop_sub.eqNullSafe(s.s_sub)
            & (e.attr_value == s.s_value))
    # The stop list is a small lookup table; Spark broadcasts it when its measured size is
    # under the broadcast threshold and shuffles otherwise.
    return e.join(s, cond, "left_anti").drop("stop_type", "stop_sub")


def clean_edges(usable: DataFrame) -> DataFrame:
    """One row per (entity, source row, attribute, value); repeats and copies merge."""
    return usable.groupBy("entity_id", "source_row_id", "attribute", "attr_value").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.max("modified_ts").alias("modified_ts"),
    )


def entity_values(usable: DataFrame) -> DataFrame:
    """One row per (entity, attribute, value): first start and the sorted per-day starts.

    Takes usable edges before copies merge, as a later-starting copy counts for velocity.
    ``starts`` holds one (day, earliest start that day) per calendar day, so its length is
    bounded by the number of days in the data, whatever the number of source rows.
    """
    days = usable.groupBy("entity_id", "attribute", "attr_value",
                         F.to_date("start_ts").alias("day")).agg(F.min("start_ts").alias("ts"))
    return days.groupBy("entity_id", "attribute", "attr_value").agg(
        F.min("ts").alias("first_start"),
        F.array_sort(F.collect_list(F.struct("day", "ts"))).alias("starts"),
    )


def value_degree(values: DataFrame) -> DataFrame:
    """Distinct holders per (attribute, value); partial aggregation keeps hub values cheap."""
    return values.groupBy("attribute", "attr_value").agg(F.count("*").alias("n_entities"))


def shared_entity_values(values: DataFrame, config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entity values on values held by ``min_entities``..``max_entities`` entities.

    Hub values go first.  A hub may be on a tenth of all rows, so its holders are spread over
    ``HUB_SALTS`` join keys; after that no key has more than ``max_entities`` rows.
    """
    key = ["attribute", "attr_value"]
    degree = value_degree(values)
    salts = F.explode(F.sequence(F.lit(0), F.lit(HUB_SALTS - 1)))
    hubs = degree.where(F.col("n_entities") > config.max_entities).select(*key, salts.alias("salt"))
    salted = values.withColumn("salt", F.pmod(F.xxhash64("entity_id"), F.lit(HUB_SALTS)).cast("int"))
    rest = salted.join(hubs, [*key, "salt"], "left_anti").drop("salt")
    keep = degree.where(F.col("n_entities").between(config.min_entities, config.max_entities))
    return rest.join(keep.select(*key), key, "left_semi")


def early_holders(values: DataFrame, config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Of values that ever reach ``max_entities + 1`` holders: the holders before that one, who may link until then.

    A value links at time t only while fewer than ``max_entities + 1`` entities held it before t, i.e. while
    t <= cutoff, the first start of that holder.  Hub holders are spread over ``HUB_SALTS`` groups, and only the
    first ones of each group are ranked together, so no task sees all holders of a hub value.
    """
    limit = config.max_entities + 1
    key = ["attribute", "attr_value"]
    salts = F.explode(F.sequence(F.lit(0), F.lit(HUB_SALTS - 1)))
    hubs = value_degree(values).where(F.col("n_entities") >= limit).select(*key, salts.alias("salt"))
    held = values.withColumn("salt", F.pmod(F.xxhash64("entity_id"), F.lit(HUB_SALTS)).cast("int")).join(
        hubs, [*key, "salt"], "left_semi")
    for group in ([*key, "salt"], key):
        order = Window.partitionBy(*group).orderBy("first_start", "entity_id")
        held = held.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
    last = F.max("first_start").over(Window.partitionBy(*key))
    return held.withColumn("cutoff", last).where("first_start < cutoff").select(*values.columns, "cutoff")


def linkable_values(values: DataFrame, config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entity values that can take part in a link, with an optional per-value ``cutoff``."""
    if config.degree not in ("horizon", "as_of"):
        raise ValueError(f"unknown degree mode {config.degree!r}")
    shared = shared_entity_values(values, config).withColumn("cutoff", F.lit(None).cast("timestamp"))
    return shared if config.degree == "horizon" else shared.unionByName(early_holders(values, config))


# ---------------------------------------------------------------------------
# Point-in-time joins
# ---------------------------------------------------------------------------

def distinct_spine(spine: DataFrame) -> DataFrame:
    return spine.select("entity_id", "as_of").distinct()


def edges_as_of(spine_d: DataFrame, linkable: DataFrame) -> DataFrame:
    """Seeds: each spine row's own linkable values that began strictly before ``as_of``."""
    v = linkable.alias("v")
    s = spine_d.alias("s")
    cond = (F.col("s.entity_id") == F.col("v.entity_id")) & (F.col("v.first_start") < F.col("s.as_of"))
    cond = cond & (F.col("v.cutoff").isNull() | (F.col("s.as_of") <= F.col("v.cutoff")))
    return s.join(v, cond).select(
        F.col("s.entity_id").alias("entity_id"), F.col("s.as_of").alias("as_of"),
        F.col("v.attribute").alias("attribute"), F.col("v.attr_value").alias("attr_value"),
        F.col("v.starts").alias("starts"))


def status_as_of(keys: DataFrame, status: DataFrame, entity_col: str = "entity_id",
                 time_col: str = "as_of", config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left interval join: status rows with ``valid_from < t <= valid_to`` (null = open)."""
    st = status.where(F.col("entity_type") == config.status_entity_type).select(
        F.col("entity_id").alias("_st_entity"), "status", "valid_from", "valid_to")
    t = F.col(time_col)
    cond = ((F.col(entity_col) == F.col("_st_entity")) & (F.col("valid_from") < t)
            & (F.col("valid_to").isNull() | (t <= F.col("valid_to"))))
    return keys.join(st, cond, "left").drop("_st_entity")


def single_history(status: DataFrame) -> DataFrame:
    """Non-overlapping ``(entity_id, status, valid_from, valid_to)`` periods from status rows that may overlap.

    An entity's times are cut wherever a row begins or ends; the row that began last (ties: the greatest status)
    gives each piece its status, and touching pieces of one status are joined.  Rows without a status, a start or any
    duration are left out.
    """
    rows = status.where("status is not null and valid_from is not null and (valid_to is null or valid_to > valid_from)").select(
        "entity_id", "status", "valid_from", "valid_to").distinct()
    time = Window.partitionBy("entity_id").orderBy("start")
    pieces = rows.select("entity_id", F.explode(F.array("valid_from", "valid_to")).alias("start")).where(
        "start is not null").distinct().select("entity_id", "start", F.lead("start").over(time).alias("stop"))
    holds = (F.col("valid_from") <= F.col("start")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("stop")))
    named = pieces.join(rows, "entity_id").where(holds).groupBy("entity_id", "start", "stop").agg(
        F.max(F.struct("valid_from", "status"))["status"].alias("status"))
    joins = (F.lag("stop").over(time) == F.col("start")) & (F.lag("status").over(time) == F.col("status"))
    begins = named.withColumn("begins", F.when(joins, 0).otherwise(1))
    return begins.withColumn("period", F.sum("begins").over(time)).groupBy("entity_id", "status", "period").agg(
        F.min("start").alias("valid_from"), F.when(F.count("stop") == F.count("*"), F.max("stop")).alias("valid_to")).drop("period")


def _min_day_gap(a: Column, b: Column, t: Column) -> Column:
    """Smallest |day difference| between an element of ``a`` and one of ``b``, both < t.

    Both arrays hold (day, ts) structs.  They are tagged, merged and sorted once; the
    closest cross pair is adjacent in that order, so one pass finds it.
    """
    left = F.transform(F.filter(a, lambda x: x["ts"] < t),
                       lambda x: F.struct(x["day"].alias("day"), F.lit(0).alias("side")))
    right = F.transform(F.filter(b, lambda x: x["ts"] < t),
                        lambda x: F.struct(x["day"].alias("day"), F.lit(1).alias("side")))
    merged = F.array_sort(F.concat(left, right))
    init = F.struct(F.lit(None).cast("date").alias("last0"),
                    F.lit(None).cast("date").alias("last1"),
                    F.lit(None).cast("int").alias("gap"))

    def step(acc: Column, x: Column) -> Column:
        other = F.when(x["side"] == 0, acc["last1"]).otherwise(acc["last0"])
        return F.struct(
            F.when(x["side"] == 0, x["day"]).otherwise(acc["last0"]).alias("last0"),
            F.when(x["side"] == 1, x["day"]).otherwise(acc["last1"]).alias("last1"),
            F.least(acc["gap"], F.datediff(x["day"], other)).alias("gap"),
        )

    return F.aggregate(merged, init, step, lambda acc: acc["gap"])


def matches(seeds: DataFrame, linkable: DataFrame, parts: int) -> DataFrame:
    """One row per (seed, time, linked entity, shared value) with the value's day gap.

    A value of a few hundred holders makes far more rows than it has, so the join is cut into ``parts`` tasks
    instead of by the size of what it reads.
    """
    seeds, linkable = (side.repartition(parts, "attribute", "attr_value") for side in (seeds, linkable))
    o = linkable.select(
        F.col("entity_id").alias("linked_id"), "attribute", "attr_value",
        F.col("first_start").alias("l_first"), F.col("starts").alias("l_starts"))
    m = seeds.join(o, ["attribute", "attr_value"]).where(
        (F.col("linked_id") != F.col("entity_id")) & (F.col("l_first") < F.col("as_of")))
    return m.select("entity_id", "as_of", "linked_id", "attribute",
                    _min_day_gap(F.col("starts"), F.col("l_starts"), F.col("as_of")).alias("gap"))


def link_pairs(m: DataFrame, config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roll matches up to (seed, time, linked entity) and drop secondary-only pairs.

    Columns: ``n_<attribute>`` shared values per attribute, ``n_shared``, ``fast_<d>``.
    """
    d1, d2 = config.velocity_days
    aggs = [F.count_if(F.col("attribute") == a).alias(f"n_{a}") for a in config.attributes]
    aggs += [F.count("*").alias("n_shared"), F.min("gap").alias("min_gap")]
    p = m.groupBy("entity_id", "as_of", "linked_id").agg(*aggs)
    primary = [F.col(f"n_{a}") > 0 for a in config.attributes if a != config.secondary_attribute]
    keep = primary[0]
    for c in primary[1:]:
        keep = keep | c
    return p.where(keep).select(
        "*", (F.col("min_gap") <= d1).alias(f"fast_{d1}"),
        (F.col("min_gap") <= d2).alias(f"fast_{d2}")).drop("min_gap")


# ---------------------------------------------------------------------------
# Flags
# ---------------------------------------------------------------------------

def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _status_in(codes: tuple[str, ...]) -> Column:
    return F.coalesce(F.col("status").isin(*codes), F.lit(False))


def is_bad(config: LinkConfig = DEFAULT_CONFIG) -> Column:
    """Whether ``status`` is a code of bad standing; false for null."""
    st = F.col("status")
    parts = [st.startswith(p) for p in config.bad_prefixes] + [st.isin(*config.bad_codes)]
    return F.coalesce(_any(parts), F.lit(False))


FEATURE_GROUPS = {
    "counts": ["link", "bad"],
    "status": ["bad", "fraud", "decline", "credit", "fraud_application", "fraud_first_party",
               "fraud_third_party", "fraud_manual_decline", "fraud_weak",
               "fraud_manual_decline_weak", "decline_weak", "credit_weak", "credit_strong"],
    "suspicious": ["ip_only", "address_only", "suspicious_1", "suspicious_2", "suspicious_3",
                   "suspicious_4"],
    "relationship": ["individual", "individual_bad", "household", "household_bad",
                     "business", "business_bad"],
    "velocity": ["velocity_15", "velocity_60"] + [
        f"velocity_{d}_{c}" for d in (15, 60)
        for c in ("bad", "fraud", "decline", "suspicious_1", "suspicious_4")],
    "presence": list(ATTRIBUTES) + ["name"],
}


def feature_flags(pairs: DataFrame, with_status: bool = True,
                  config: LinkConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The 55 boolean rules on a (seed, time, linked entity[, status]) row, in output order."""
    has = {a: F.col(f"n_{a}") > 0 for a in config.attributes}
    d1, d2 = config.velocity_days
    addresses = ["address_business", "address_home", "address_mail"]
    ip_only = has["ip"] & ~_any([has[a] for a in config.attributes if a != "ip"])
    address_only = _any([has[a] for a in addresses]) & ~_any(
        [has[a] for a in config.attributes if a not in addresses])
    weak = ip_only | address_only
    identity = _any([has["taxid_business"], has["taxid_person"], has["name_trade"],
                     has["name_legal"], has["owner"]])
    infra = _any([has["phone_business"], has["phone_home"], has["ip"], has["device"],
                  has["bank_account"]])
    if with_status:
        bad, fraud = is_bad(config), _status_in(config.fraud_codes)
        decline, credit = _status_in(config.decline_codes), _status_in(config.credit_codes)
        single = {c: F.coalesce(F.col("status") == c, F.lit(False)) for c in config.fraud_single_codes}
    else:
        bad = fraud = decline = credit = F.lit(False)
        single = {c: F.lit(False) for c in config.fraud_single_codes}
    susp1 = infra & ~identity
    susp3 = has["bank_account"] & ~identity
    fast1, fast2 = F.col(f"fast_{d1}"), F.col(f"fast_{d2}")
    individual = has["bank_account"] | has["taxid_person"] | has["owner"]
    household = ~has["owner_surname"] & (
        has["bank_account"] | (has["address_home"] & (has["phone_business"] | has["phone_home"] | has["ip"])))
    business = (has["taxid_business"] | (has["name_trade"] & has["name_legal"])
                | has["address_business"] | has["url"])
    flags: dict[str, Column] = {
        "link": F.lit(True),
        f"velocity_{d1}": fast1,
        f"velocity_{d2}": fast2,
        "ip_only": ip_only,
        "address_only": address_only,
        "bad": bad,
        "fraud": fraud,
        "decline": decline,
        "credit": credit,
    }
    for c in config.fraud_single_codes:
        flags[c] = single[c]
    flags.update({
        "fraud_weak": fraud & weak,
        "fraud_manual_decline_weak": single.get("fraud_manual_decline", F.lit(False)) & weak,
        "decline_weak": decline & weak,
        "credit_weak": credit & weak,
        "credit_strong": credit & (identity | has["bank_account"] | has["email"] | has["url"]),
        "suspicious_1": susp1,
        "suspicious_2": susp3 & bad,
        "suspicious_3": susp3,
        "suspicious_4": susp1 & bad,
        "individual": individual,
        "individual_bad": individual & bad,
        "household": household,
        "household_bad": household & bad,
        "business": business,
        "business_bad": business & bad,
    })
    crossed = {"bad": bad, "fraud": fraud, "decline": decline, "suspicious_1": susp1,
               "suspicious_4": susp1 & bad}
    for d, fast in ((d1, fast1), (d2, fast2)):
        for name, cond in crossed.items():
            flags[f"velocity_{d}_{name}"] = fast & cond
    for a in config.attributes:
        flags[a] = has[a]
    flags["name"] = has["name_trade"] | has["name_legal"]
    return flags


def feature_names(config: LinkConfig = DEFAULT_CONFIG) -> list[str]:
    """The 55 feature names in output order (each becomes ``<name>_ct``)."""
    d1, d2 = config.velocity_days
    names = ["link", f"velocity_{d1}", f"velocity_{d2}", "ip_only", "address_only", "bad",
             "fraud", "decline", "credit", *config.fraud_single_codes, "fraud_weak",
             "fraud_manual_decline_weak", "decline_weak", "credit_weak", "credit_strong",
             "suspicious_1", "suspicious_2", "suspicious_3", "suspicious_4", "individual",
             "individual_bad", "household", "household_bad", "business", "business_bad"]
    for d in (d1, d2):
        names += [f"velocity_{d}_{c}" for c in ("bad", "fraud", "decline", "suspicious_1", "suspicious_4")]
    names += list(config.attributes) + ["name"]
    return names


def spine_counts(spine: DataFrame, pairs: DataFrame, features: list[str],
                 with_status: bool = True, config: LinkConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum the chosen flags per spine row; unlinked rows get zeros, repeated rows survive."""
    rows = pairs
    if with_status:
        rows = rows.select("entity_id", "as_of", "linked_id", "status",
                           *[c for c in pairs.columns if c.startswith(("n_", "fast_"))])
    flags = feature_flags(rows, with_status, config)
    # Evaluate each rule once per pair row in a projection, then count plain booleans.
    flagged = rows.select("entity_id", "as_of", *[flags[f].alias(f"_f_{f}") for f in features])
    per_spine = flagged.groupBy("entity_id", "as_of").agg(
        *[F.count_if(F.col(f"_f_{f}")).alias(f"{f}_ct") for f in features])
    out = spine.select("entity_id", "as_of").join(per_spine, ["entity_id", "as_of"], "left")
    return out.select("entity_id", "as_of",
                      *[F.coalesce(F.col(f"{f}_ct"), F.lit(0)).cast("bigint").alias(f"{f}_ct")
                        for f in features])


def with_date_parts(df: DataFrame, ts: str = "as_of") -> DataFrame:
    """Integer year, month and day of ``ts`` for a date-partitioned write."""
    return df.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


@dataclass
class LinkStages:
    """The intermediate DataFrames of one link computation (all lazy)."""
    usable: DataFrame
    clean: DataFrame
    values: DataFrame
    linkable: DataFrame
    spine_d: DataFrame
    seeds: DataFrame
    matches: DataFrame
    pairs: DataFrame


def link_stages(spine: DataFrame, edges: DataFrame, stop: DataFrame,
                config: LinkConfig = DEFAULT_CONFIG, horizon: Column | None = None) -> LinkStages:
    """Build the lazy plan of the link job up to the pair rows; only the edges are counted at once."""
    if horizon is None:
        horizon = spine_horizon(spine)
    usable = usable_edges(edges, stop, horizon, config)
    clean = clean_edges(usable)
    values = entity_values(usable)
    linkable = linkable_values(values, config)
    spine_d = distinct_spine(spine)
    seeds = edges_as_of(spine_d, linkable)
    tasks = edges.sparkSession.sparkContext.defaultParallelism + edges.count() // EDGES_PER_TASK
    m = matches(seeds, linkable, tasks)
    pairs = link_pairs(m, config)
    return LinkStages(usable, clean, values, linkable, spine_d, seeds, m, pairs)


def link_features(spine: DataFrame, edges: DataFrame, status: DataFrame | None, stop: DataFrame,
                  features: list[str] | None = None, config: LinkConfig = DEFAULT_CONFIG,
                  horizon: Column | None = None) -> DataFrame:
    """Per spine row: ``<feature>_ct`` counts of linked entities (all 55 by default).

    With ``status`` the linked entity's status at the spine time is joined in; a pair with
    k applying status rows counts k times, and one with none counts once with no status.
    """
    st = link_stages(spine, edges, stop, config, horizon)
    features = features or feature_names(config)
    pairs = st.pairs
    with_status = status is not None
    if with_status:
        pairs = status_as_of(pairs, status, "linked_id", "as_of", config)
    return spine_counts(spine, pairs, features, with_status, config)
