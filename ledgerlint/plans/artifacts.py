"""Jobs on the definitions of custom artifacts over a folder of business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import artifacts as op
from ledgerlint.operators.admin import resequence_enums as resequence
from ledgerlint.session import fresh_path
from ledgerlint.sources.tables import read_table

MENU_LANGUAGE = "en"
# Definition tables in the extract, with the columns that each of them fills.
DEFINITION_COLUMNS = {
    "custom_field_attributes": ("lu", "lu_type", "attribute_name", "prompt", "used_db", "published_db", "note"),
    "custom_fields_tab": ("lu", "lu_type", "po_id"),
    "custom_info_cards_tab": ("lu", "lu_type", "po_id"),
    "custom_lus": ("lu", "lu_type", "package_name", "used_db", "published_db"),
    "custom_enumerations": ("lu", "used_db", "published_db"),
    "custom_menu": ("menu_id", "window", "po_id"),
    "custom_menu_text": ("menu_id", "language_code", "title"),
    "custom_event": ("event_lu_name", "event_id", "event_enable", "event_description", "event_type_db"),
    "custom_event_action": ("event_lu_name", "event_id", "event_action_type", "action_enable", "description"),
    "quick_report": ("quick_report_id", "category_description", "description", "comments", "po_id"),
}
LIST_COLUMNS = {
    "custom_objects_all": ("objkey", "name", "info", "application_object", "type", "title", "approved", "published", "po_id"),
    "config_package_items": ("objkey", "package_name"),
}


def _tables(spark: SparkSession, tables_dir: str, columns: dict[str, tuple[str, ...]]) -> dict[str, DataFrame]:
    """The extract of all definitions, taken apart into its tables."""
    extract = read_table(spark, tables_dir, "custom_definitions")
    return {source: extract.where(F.col("source") == source).select(*names) for source, names in columns.items()}


def definition_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The definition tables by the names that the inventory operators use."""
    t = _tables(spark, tables_dir, DEFINITION_COLUMNS)
    t["fnd_event"] = t.pop("custom_event")
    t["fnd_event_action"] = t.pop("custom_event_action").withColumnRenamed("event_action_type", "fnd_event_action_type")
    return t


def artifact_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every custom artifact, from the tables that define it."""
    return op.artifact_inventory(definition_tables(spark, tables_dir), MENU_LANGUAGE)


def best_artifact_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every custom artifact with its package, from the consolidated list, which the extract always has."""
    return op.best_artifact_inventory(_tables(spark, tables_dir, LIST_COLUMNS), MENU_LANGUAGE)


def export_artifact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.export_artifact_lines(spark, best_artifact_inventory(spark, tables_dir), fresh_path(spark, "artifact_lines"))


def artifact_list_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artifacts missing from the consolidated list, or listed without a definition."""
    return op.artifact_list_gaps(read_table(spark, tables_dir, "custom_definitions"))


def resequence_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New sequence numbers for the values of every custom enumeration."""
    values = {"custom_enum_values": ("lu", "rowkey", "client_value", "seq_no")}
    return resequence(_tables(spark, tables_dir, values)["custom_enum_values"])
