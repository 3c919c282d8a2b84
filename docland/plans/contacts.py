"""Reports and flat views over the contact document table.

Email and phone arrays are contact arrays: each element carries an
``invalid`` and an ``isPrimary`` flag. Valid means ``invalid`` is false; a
NULL flag or a NULL element matches nothing (three-valued logic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.text import clean_lower
from docland.functions.timestamps import EXPORTED_CURSOR, text_to_instant
from docland.operators.flatten import flatten
from docland.operators.versions import campaign_current_rows
from docland.runtime import read_table
from docland.sources.control import configured_columns, project_configured


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_docs")


def valid_elements(array: Column) -> Column:
    return F.filter(array, lambda x: x.getField("invalid") == F.lit(False))


def primary_elements(array: Column) -> Column:
    return F.filter(valid_elements(array), lambda x: x.getField("isPrimary") == F.lit(True))


def contact_valid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's email elements explicitly marked valid, in stored order."""
    return _contacts(spark, tables_dir).select("_id", valid_elements(F.col("emails")).alias("valid_emails"))


def contact_primary_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid primary emails as flat rows; one row of NULLs when a contact has none."""
    df = _contacts(spark, tables_dir).select("_id", "emails")
    flat = flatten(df, spread=["emails"], json_schemas={}, infer_missing=False)
    return flat.select("_id", *[c for c in flat.columns if c.startswith("emails_primary_")])


def contact_other_email_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four valid non-primary emails spread over four groups of columns.

    Built from the array directly, without exploding primaries, so there is
    exactly one row per contact.
    """
    return _other_slots(_contacts(spark, tables_dir).select("_id", "emails"), "emails")


def _other_slots(df: DataFrame, array: str, slots: int = 4) -> DataFrame:
    element = df.schema[array].dataType.elementType
    others = F.filter(valid_elements(F.col(array)), lambda x: x.getField("isPrimary") == F.lit(False))
    cols = []
    for k in range(slots):
        slot = F.get(others, k)
        cols += [slot.getField(f.name).alias(f"{array}_other_{k + 1}_{f.name}") for f in element.fields]
    return df.select("_id", *cols)


def contact_phone_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones spread into primary rows plus four other-phone slots."""
    df = _contacts(spark, tables_dir).select("_id", "phones")
    return flatten(df, spread=["phones"], json_schemas={}, infer_missing=False)


def contact_flatten_with_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole contact documents flattened, emails and phones spread into slots."""
    return flatten(_contacts(spark, tables_dir), spread=["emails", "phones"])


def contact_primary_email_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised primary addresses held by two or more contacts."""
    contacts = _contacts(spark, tables_dir)
    addresses = contacts.select("id", F.explode(primary_elements(F.col("emails"))).alias("e")) \
        .select("id", clean_lower(F.col("e.value")).alias("email")).where(F.col("email").isNotNull())
    # Distinct pairs first: the shuffle on (email, id) spreads a widely shared
    # address over many tasks, and only shared addresses get an id list.
    pairs = addresses.distinct()
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("email")
    per_address = pairs.join(shared, "email", "left_semi").groupBy("email").agg(F.array_sort(F.collect_list("id")).alias("contact_ids"))
    return per_address.select("email", F.size("contact_ids").cast("bigint").alias("n_contacts"), "contact_ids") \
        .where(F.col("n_contacts") >= 2)


def contact_campaign_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled contacts per campaign id, flagging ids missing from the campaign export."""
    enrolled = _contacts(spark, tables_dir).select("id", F.explode("campaign_ids").alias("campaign_id")) \
        .where(F.col("campaign_id").isNotNull())
    per_campaign = enrolled.groupBy("campaign_id").agg(F.count_distinct("id").alias("n_contacts"))
    exported = read_table(spark, tables_dir, "campaign_docs").select(F.col("_id").alias("campaign_id")).distinct() \
        .withColumn("exported", F.lit(True))
    return per_campaign.join(exported, "campaign_id", "left").select(
        "campaign_id", "n_contacts", F.coalesce(F.col("exported"), F.lit(False)).alias("exported"))


def contact_email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts and distinct valid addresses per email domain."""
    addresses = _contacts(spark, tables_dir).select("id", F.explode(valid_elements(F.col("emails"))).alias("e")) \
        .select("id", clean_lower(F.col("e.value")).alias("address")) \
        .where(F.col("address").contains("@"))
    with_domain = addresses.select("id", "address", F.substring_index("address", "@", -1).alias("domain"))
    return with_domain.groupBy("domain").agg(F.count_distinct("id").alias("n_contacts"),
                                             F.count_distinct("address").alias("n_addresses"))


def contact_custom_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact custom JSON, including the JSON text in its prefs field, as flat columns."""
    return flatten(_contacts(spark, tables_dir).select("_id", "custom"))


def exported_cursor(text: Column) -> Column:
    """The instant of a cursor text in one of the exact forms that contact exports write; NULL for any other."""
    return F.when(text.rlike(EXPORTED_CURSOR), text_to_instant(text))


def contact_cursor_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's textual cursor read as an instant, with a readability flag."""
    text = F.col("updatedAt")
    cursor = exported_cursor(text)
    return _contacts(spark, tables_dir).select("_id", "updatedAt", cursor.alias("cursor"),
                                               (text.isNull() | cursor.isNotNull()).alias("readable"))


def project_configured_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact documents reduced to the configured columns, still nested."""
    columns = configured_columns(read_table(spark, tables_dir, "table_column_list"), "contact")
    return project_configured(_contacts(spark, tables_dir), columns)


def owner_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns and contacts per owner id (NULL owner as its own row), showing the skew.

    Both sides are aggregated per owner before the outer join, so the hot
    owner is one row on each side.
    """
    campaigns = campaign_current_rows(read_table(spark, tables_dir, "campaign_docs")) \
        .groupBy("owner_id").agg(F.count_distinct("_id").alias("n_campaigns"))
    contacts = _contacts(spark, tables_dir).groupBy("owner_id").agg(F.count_distinct("id").alias("n_contacts"))
    joined = campaigns.join(contacts, campaigns["owner_id"].eqNullSafe(contacts["owner_id"]), "full")
    return joined.select(F.coalesce(campaigns["owner_id"], contacts["owner_id"]).alias("owner_id"),
                         F.coalesce(F.col("n_campaigns"), F.lit(0)).alias("n_campaigns"),
                         F.coalesce(F.col("n_contacts"), F.lit(0)).alias("n_contacts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_VALID = "x.invalid = false"
_PRIMARY = "x.invalid = false AND x.isPrimary = true"
_OTHER = "x.invalid = false AND x.isPrimary = false"

CONTACT_VALID_EMAILS_SQL = f"SELECT _id, list_filter(emails, lambda x: {_VALID}) AS valid_emails FROM contact_docs"

CONTACT_PRIMARY_EMAIL_SQL = f"""
SELECT c._id, p.e.value AS emails_primary_value, p.e.isPrimary AS emails_primary_isPrimary,
       p.e.invalid AS emails_primary_invalid, p.e.type AS emails_primary_type
FROM contact_docs c
LEFT JOIN (SELECT _id, unnest(list_filter(emails, lambda x: {_PRIMARY})) AS e FROM contact_docs) p ON p._id = c._id
"""


def _slots_sql(array: str, fields: tuple) -> str:
    return ", ".join(f"o[{k}].{f} AS {array}_other_{k}_{f}" for k in range(1, 5) for f in fields)


CONTACT_OTHER_EMAIL_SLOTS_SQL = f"""
SELECT _id, {_slots_sql("emails", ("value", "isPrimary", "invalid", "type"))}
FROM (SELECT _id, list_filter(emails, lambda x: {_OTHER}) AS o FROM contact_docs)
"""

CONTACT_PHONE_SLOTS_SQL = f"""
SELECT c._id, p.e.value AS phones_primary_value, p.e.isPrimary AS phones_primary_isPrimary,
       p.e.invalid AS phones_primary_invalid, p.e.kind AS phones_primary_kind,
       {_slots_sql("phones", ("value", "isPrimary", "invalid", "kind"))}
FROM (SELECT _id, list_filter(phones, lambda x: {_OTHER}) AS o FROM contact_docs) c
LEFT JOIN (SELECT _id, unnest(list_filter(phones, lambda x: {_PRIMARY})) AS e FROM contact_docs) p ON p._id = c._id
"""

CONTACT_PRIMARY_EMAIL_DUPLICATES_SQL = f"""
WITH a AS (SELECT DISTINCT id, lower(trim(e.value)) AS email
           FROM (SELECT id, unnest(list_filter(emails, lambda x: {_PRIMARY})) AS e FROM contact_docs)
           WHERE e.value IS NOT NULL)
SELECT email, count(*) AS n_contacts, list_sort(list(id)) AS contact_ids FROM a GROUP BY email HAVING count(*) >= 2
"""

CONTACT_CAMPAIGN_ENROLLMENT_SQL = """
WITH e AS (SELECT id, unnest(campaign_ids) AS campaign_id FROM contact_docs)
SELECT campaign_id, count(DISTINCT id) AS n_contacts,
       campaign_id IN (SELECT _id FROM campaign_docs WHERE _id IS NOT NULL) AS exported
FROM e WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""

CONTACT_EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH a AS (SELECT id, lower(trim(e.value)) AS address
           FROM (SELECT id, unnest(list_filter(emails, lambda x: {_VALID})) AS e FROM contact_docs))
SELECT string_split(address, '@')[-1] AS domain, count(DISTINCT id) AS n_contacts,
       count(DISTINCT address) AS n_addresses
FROM a WHERE address LIKE '%@%' GROUP BY 1
"""

CONTACT_CUSTOM_PARSE_SQL = """
SELECT _id, json_extract_string(custom, '$.linkedin') AS custom_linkedin,
       CAST(json_extract(json_extract_string(custom, '$.prefs'), '$.digest') AS BOOLEAN) AS custom_prefs_digest,
       json_extract_string(json_extract_string(custom, '$.prefs'), '$.lang') AS custom_prefs_lang,
       CAST(json_extract(custom, '$.score') AS DOUBLE) AS custom_score,
       json_extract_string(custom, '$.source') AS custom_source
FROM contact_docs
"""

CONTACT_CURSOR_SQL = r"""
CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3}Z|[+-]\d{2}:\d{2})')
          THEN TRY_CAST(updatedAt AS TIMESTAMPTZ)
     WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
          THEN TRY_CAST(updatedAt || '+00' AS TIMESTAMPTZ)
     WHEN regexp_full_match(updatedAt, '\d+')
          THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST(updatedAt AS BIGINT))
     END
"""

CONTACT_CURSOR_COERCE_SQL = f"""
SELECT _id, updatedAt, cursor, (updatedAt IS NULL OR cursor IS NOT NULL) AS readable
FROM (SELECT _id, updatedAt, {CONTACT_CURSOR_SQL} AS cursor FROM contact_docs)
"""

OWNER_WORKLOAD_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST,
                                                         _exported_at DESC NULLS LAST, name ASC NULLS FIRST,
                                                 owner.id ASC NULLS FIRST, archived ASC NULLS FIRST) AS rn
                            FROM campaign_docs) WHERE rn = 1),
     a AS (SELECT owner.id AS owner_id, count(DISTINCT _id) AS n_campaigns FROM cur GROUP BY 1),
     b AS (SELECT owner_id, count(DISTINCT id) AS n_contacts FROM contact_docs GROUP BY 1)
SELECT coalesce(a.owner_id, b.owner_id) AS owner_id, coalesce(n_campaigns, 0) AS n_campaigns,
       coalesce(n_contacts, 0) AS n_contacts
FROM a FULL JOIN b ON a.owner_id IS NOT DISTINCT FROM b.owner_id
"""

PROJECT_CONFIGURED_COLUMNS_SQL = """
SELECT _id, id, updatedAt, firstName, lastName, owner_id, emails, phones, custom, stage FROM contact_docs
"""
