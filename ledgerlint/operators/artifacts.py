"""Inventory of custom ERP artifacts and its semicolon-separated export.

The nine artifact kinds are small joins of their definition tables stacked
with a distinct union. Which source is used is decided while the plan is
built, from the tables supplied: the consolidated object table (with
package names when the package table is there), else the nine-kind union,
else the four kinds that always exist.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARTIFACT_COLUMNS = ("name", "info", "application_object", "type", "title", "approved", "published", "po_id",
                    "package")


def _kind(df: DataFrame, application_object, kind: str, title, name, approved, published, info, po_id) -> DataFrame:
    lit = lambda v: v if isinstance(v, Column) else F.lit(v).cast("string")
    return df.select(lit(name).cast("string").alias("name"), lit(info).cast("string").alias("info"),
                     lit(application_object).cast("string").alias("application_object"),
                     F.lit(kind).alias("type"), lit(title).cast("string").alias("title"),
                     lit(approved).cast("string").alias("approved"), lit(published).cast("string").alias("published"),
                     lit(po_id).cast("string").alias("po_id"), F.lit(None).cast("string").alias("package"))


def _always_present(t: Mapping[str, DataFrame], language: str) -> list[DataFrame]:
    """Menus (in one language), custom events, their actions and quick reports."""
    menu = t["custom_menu"].join(t["custom_menu_text"].where(F.col("language_code") == language), "menu_id")
    events = t["fnd_event"].where(F.col("event_type_db") == "CUSTOM")
    actions = t["fnd_event_action"].join(events.select("event_id", "event_lu_name"), ["event_id", "event_lu_name"])
    return [
        _kind(menu, F.col("window"), "CUSTOM_MENU", F.col("title"), F.col("menu_id"), "TRUE", "TRUE", None,
              F.col("po_id")),
        _kind(events, F.col("event_lu_name"), "CUSTOM_EVENT", None, F.col("event_id"), F.col("event_enable"),
              F.col("event_enable"), F.col("event_description"), None),
        _kind(actions, F.col("event_lu_name"), "CUSTOM_EVENT_ACTION", F.col("fnd_event_action_type"),
              F.col("event_id"), F.col("action_enable"), F.col("action_enable"), F.col("description"), None),
        _kind(t["quick_report"], F.col("category_description"), "QUICK_REPORT", F.col("description"),
              F.col("quick_report_id"), "TRUE", "TRUE", F.col("comments"), F.col("po_id")),
    ]


def _union_distinct(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def artifact_inventory(t: Mapping[str, DataFrame], language: str) -> DataFrame:
    """Distinct union of the nine artifact kinds built from their definition tables."""
    cfa = t["custom_field_attributes"]
    fields = cfa.where(F.col("lu_type") == "CUSTOM_FIELD").join(
        t["custom_fields_tab"].select("lu", "lu_type", "po_id"), ["lu", "lu_type"])
    lu_attrs = cfa.where(F.col("lu_type") == "CUSTOM_LU").join(
        t["custom_lus"].select("lu", "lu_type"), ["lu", "lu_type"])
    cards = cfa.where(F.col("lu_type") == "INFO_CARD").join(
        t["custom_info_cards_tab"].select("lu", "lu_type", "po_id"), ["lu", "lu_type"])
    parts = [
        _kind(fields, F.col("lu"), "CUSTOM_FIELD", F.col("prompt"), F.col("attribute_name"), F.col("used_db"),
              F.col("published_db"), F.col("note"), F.col("po_id")),
        _kind(t["custom_lus"], F.col("lu"), "CUSTOM_LU", None, F.col("package_name"), F.col("used_db"),
              F.col("published_db"), None, None),
        _kind(lu_attrs, F.col("lu"), "CUSTOM_LU_ATTRIBUTE", F.col("prompt"), F.col("attribute_name"),
              F.col("used_db"), F.col("published_db"), F.col("note"), None),
        _kind(cards, F.col("lu"), "INFORMATION_CARD", F.col("prompt"), F.col("attribute_name"), F.col("used_db"),
              F.col("published_db"), F.col("note"), F.col("po_id")),
        _kind(t["custom_enumerations"], F.col("lu"), "CUSTOM_ENUMERATION", None, F.col("lu"), F.col("used_db"),
              F.col("published_db"), None, None),
        *_always_present(t, language),
    ]
    return _union_distinct(parts)


def fallback_inventory(t: Mapping[str, DataFrame], language: str) -> DataFrame:
    """Distinct union of the four kinds that exist without custom fields;
    menus carry no presentation object here."""
    parts = _always_present(t, language)
    parts[0] = parts[0].withColumn("po_id", F.lit(None).cast("string"))
    return _union_distinct(parts)


def best_artifact_inventory(t: Mapping[str, DataFrame], language: str) -> DataFrame:
    """The consolidated object table when supplied (with package names when
    the package table is supplied too), else the nine-kind union, else the
    four-kind fallback."""
    if "custom_objects_all" in t:
        objs = t["custom_objects_all"]
        if "config_package_items" in t:
            pkg = t["config_package_items"].select("objkey", F.col("package_name").alias("package"))
            objs = objs.join(pkg, "objkey", "left")
        else:
            objs = objs.withColumn("package", F.lit(None).cast("string"))
        return objs.select(*[F.col(c).cast("string").alias(c) for c in ARTIFACT_COLUMNS])
    if "custom_fields_tab" in t:
        return artifact_inventory(t, language)
    return fallback_inventory(t, language)


def artifact_lines(inventory: DataFrame) -> DataFrame:
    """One ``name;info;application_object;type;title;approved;published;po_id;package``
    line per artifact. Only ``info`` is sanitised (LF to space, CR and tab
    removed, ';' to ','); a NULL field is empty."""
    info = F.translate(F.translate(F.col("info"), "\n\r\t", " "), ";", ",")
    fields = [info if c == "info" else F.col(c) for c in ARTIFACT_COLUMNS]
    return inventory.select(F.concat_ws(";", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line"))


def export_artifact_lines(spark: SparkSession, inventory: DataFrame, path: str) -> DataFrame:
    """Write the lines as text files under ``path`` and return them read back."""
    artifact_lines(inventory).write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# How a definition row names its artifact: (type, application object, name).
DEFINED_AS = {
    "custom_lus": ("CUSTOM_LU", "lu", "package_name"),
    "custom_enumerations": ("CUSTOM_ENUMERATION", "lu", "lu"),
    "custom_menu": ("CUSTOM_MENU", "window", "menu_id"),
    "custom_event": ("CUSTOM_EVENT", "event_lu_name", "event_id"),
    "quick_report": ("QUICK_REPORT", "category_description", "quick_report_id"),
}
# Attributes by the type of their logical unit: the artifact type, and the
# source that has to hold the unit too.
ATTRIBUTES_AS = {
    "CUSTOM_FIELD": ("CUSTOM_FIELD", "custom_fields_tab"),
    "CUSTOM_LU": ("CUSTOM_LU_ATTRIBUTE", "custom_lus"),
    "INFO_CARD": ("INFORMATION_CARD", "custom_info_cards_tab"),
}


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality of ``columns`` in which NULL equals NULL."""
    out = F.lit(True)
    for c in columns:
        out = out & left[c].eqNullSafe(right[c])
    return out


def artifact_list_gaps(definitions: DataFrame) -> DataFrame:
    """Artifacts that only their definitions or only the consolidated list hold.

    ``definitions`` is the extract of all definition rows, told apart by
    ``source``. Both sides are stacked and grouped once, which also makes NULL
    equal NULL; '' counts as NULL.
    """
    text = [f.name for f in definitions.schema if f.dataType.simpleString() == "string"]
    rows = definitions.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in definitions.columns])
    source = F.col("source")

    def named(df: DataFrame, kind: Column, application_object: Column, name: Column, listed: bool = False) -> DataFrame:
        return df.select(kind.alias("type"), application_object.alias("application_object"),
                         name.cast("string").alias("name"), F.lit(listed).alias("listed"))

    def pick(place: int) -> Column:
        return F.coalesce(*[F.when(source == s, F.col(c[place]).cast("string")) for s, c in DEFINED_AS.items()])

    events = rows.where((source == "custom_event") & (F.col("event_type_db") == "CUSTOM"))
    kinds = F.coalesce(*[F.when(source == s, F.lit(c[0])) for s, c in DEFINED_AS.items()])
    plain = named(rows.where(source.isin(*DEFINED_AS) & ((source != "custom_event") | (F.col("event_type_db") == "CUSTOM"))),
                  kinds, pick(1), pick(2))

    held = F.lit(False)
    for lu_type, (_, holder) in ATTRIBUTES_AS.items():
        held = held | ((source == holder) & (F.col("lu_type") == lu_type))
    units = rows.where(held).select("lu", "lu_type").distinct()
    attributes = rows.where(source == "custom_field_attributes")
    attributes = attributes.join(units, _same(attributes, units, ["lu", "lu_type"]), "left_semi")
    kind = F.coalesce(*[F.when(F.col("lu_type") == t, F.lit(k)) for t, (k, _) in ATTRIBUTES_AS.items()])

    actions = rows.where(source == "custom_event_action")
    event_keys = events.select("event_lu_name", "event_id").distinct()
    actions = actions.join(event_keys, _same(actions, event_keys, ["event_lu_name", "event_id"]), "left_semi")

    both = (plain.unionByName(named(attributes, kind, F.col("lu"), F.col("attribute_name")))
            .unionByName(named(actions, F.lit("CUSTOM_EVENT_ACTION"), F.col("event_lu_name"), F.col("event_id")))
            .unionByName(named(rows.where(source == "custom_objects_all"), F.col("type"), F.col("application_object"),
                               F.col("name"), listed=True)))
    found = both.groupBy("type", "application_object", "name").agg(
        F.bool_or("listed").alias("listed"), F.bool_and("listed").alias("only_listed"))
    return found.where(~F.col("listed") | F.col("only_listed")).select(
        "type", "application_object", "name",
        F.when(F.col("listed"), F.lit("OBJECT_LIST")).otherwise(F.lit("DEFINITIONS")).alias("found_in"))
