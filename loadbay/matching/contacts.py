"""Extraction of the email addresses and phone numbers used to link customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from loadbay.functions.text import normalize_email, normalize_phone
from loadbay.operators.groups import keep_small_groups

# A contact on more records than this is a placeholder (e.g. 0000000000) and is not used to match.
MAX_RECORDS_PER_CONTACT = 10


def extract_contacts(records: DataFrame, id_column: str) -> DataFrame:
    """Return each record's normalized contacts as ``id_column``, kind and contact.

    The kind is 'email' or 'phone'. Only emails contain an '@', so the kinds never collide.
    """
    normalized = records.select(
        id_column,
        normalize_email("email").alias("email"),
        normalize_phone("phone").alias("phone"),
    )
    return normalized.unpivot(id_column, ["email", "phone"], "kind", "contact").filter(
        isnotnull("contact")
    )


def extract_personal_contacts(records: DataFrame, id_column: str) -> DataFrame:
    """Return the contacts from :func:`extract_contacts`, excluding placeholder values."""
    return keep_small_groups(
        extract_contacts(records, id_column), ["contact"], MAX_RECORDS_PER_CONTACT
    )
