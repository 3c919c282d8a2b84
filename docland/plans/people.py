"""People behind contact records: records that share email addresses belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.text import clean_lower
from docland.operators.components import connected_components, links_by_shared
from docland.plans.contact_history import contact_current_state
from docland.plans.contacts import valid_elements
from docland.runtime import read_table


def contact_addresses(contacts: DataFrame) -> DataFrame:
    """``id, address``: the distinct valid email addresses of each contact, trimmed and lower-cased."""
    return (contacts.select("id", F.explode(valid_elements(F.col("emails"))).alias("e"))
            .where(F.col("e.value").contains("@")).select("id", clean_lower(F.col("e.value")).alias("address")).distinct())


def person_of_contacts(contacts: DataFrame) -> DataFrame:
    """``id, person_id`` for every distinct contact; a person is named by the smallest id."""
    found = connected_components(links_by_shared(contact_addresses(contacts), "id", "address"))
    return (contacts.select("id").distinct().join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("person_id")))


def contact_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person each contact belongs to, and how many contacts that person has."""
    persons = person_of_contacts(read_table(spark, tables_dir, "contact_docs"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_contacts"))
    return persons.join(sizes, "person_id").select("id", "person_id", "n_contacts")


def contact_merge_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record for each person, merged from its contacts.

    Each field comes from the contact with the newest cursor that has a value, and an
    opt-out under any record counts for the person.
    """
    contacts = read_table(spark, tables_dir, "contact_docs")
    names = contacts.groupBy("id").agg(F.min(F.struct("_id", "firstName", "lastName")).alias("n")) \
        .select("id", "n.firstName", "n.lastName")
    members = (person_of_contacts(contacts).join(names, "id").join(contact_current_state(spark, tables_dir), "id", "left"))

    def newest(name: str) -> Column:
        # NULL cursors sort first, so they count as oldest.
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("cursor", -F.col("id")))).alias(name)

    merged = members.groupBy("person_id").agg(
        F.sort_array(F.collect_list("id")).alias("contact_ids"),
        *(newest(c) for c in ("firstName", "lastName", "owner_id", "company", "title", "stage")), F.max("optedOut").alias("optedOut"))
    addresses = (contact_addresses(contacts).join(members.select("id", "person_id"), "id")
                 .groupBy("person_id").agg(F.sort_array(F.collect_set("address")).alias("emails")))
    return merged.join(addresses, "person_id", "left").select(
        "person_id", "contact_ids", F.coalesce("emails", F.array().cast("array<string>")).alias("emails"), "firstName", "lastName",
        "owner_id", "company", "title", "stage", "optedOut")
