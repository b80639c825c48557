"""Entry points for entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.intake.records import get_valid_records
from starmart.plans.matching import renames, spellings
from starmart.schema import EMPLOYEE
from starmart.sources.tables import read_export
from starmart.star import Star


def link_employee_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Link employee dimension members that refer to the same person under different spellings."""
    return spellings.link_employee_identities(
        Star.open(spark, folder).members(EMPLOYEE)
    )


def cluster_title_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map the export's misspelled job titles to their canonical spelling so that reports can group them."""
    clusters_df = spellings.cluster_spelling_variants(
        read_export(spark, folder), "title_description"
    )
    return clusters_df.withColumnsRenamed(
        {"label": "cleaned_title", "usual": "usual_title"}
    )


def renamed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Detect renamed agencies and titles in the export so that trends can be tracked across name changes."""
    return renames.detect_renamed_members(get_valid_records(read_export(spark, folder)))
