"""Masking for subscriber numbers (MSISDNs), whose last four digits must not be stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted MSISDN formats. Anchored with \z because $ would also allow a trailing newline.
MASKED_NUMBER_PATTERN = r"\A[0-9]{7}\*{4}\z"
FULL_NUMBER_PATTERN = r"\A[0-9]{11}\z"
VISIBLE_DIGITS = 7
MASK = "****"


def is_masked(msisdn: Column) -> Column:
    """Return whether an MSISDN is seven digits followed by the mask."""
    return msisdn.rlike(MASKED_NUMBER_PATTERN)


def masked(msisdn: Column) -> Column:
    """Mask the last four digits of a full MSISDN, leaving any other value unchanged."""
    masked_msisdn = F.concat(F.substring(msisdn, 1, VISIBLE_DIGITS), F.lit(MASK))
    return F.when(msisdn.rlike(FULL_NUMBER_PATTERN), masked_msisdn).otherwise(msisdn)


def mask_status(msisdn: Column) -> Column:
    """Classify the masking outcome of an MSISDN as masked, already_masked, missing or unrecognised."""
    return (
        F.when(msisdn.isNull(), "missing")
        .when(is_masked(msisdn), "already_masked")
        .when(msisdn.rlike(FULL_NUMBER_PATTERN), "masked")
        .otherwise("unrecognised")
    )
