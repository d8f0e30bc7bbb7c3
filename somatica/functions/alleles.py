"""Mutation classes and allele normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Long type names of the mutation export and the store's short codes.
EXPORT_TYPE_CODES = {
    "single base substitution": "SBS",
    "insertion of <=200bp": "INS",
    "deletion of <=200bp": "DEL",
    "multiple base substitution (>=2bp and <=200bp)": "MBS",
}

MAX_ALLELE_LENGTH = 200


def export_type_code(c: Column) -> Column:
    expr = None
    for name, code in EXPORT_TYPE_CODES.items():
        expr = F.when(c == name, F.lit(code)) if expr is None else expr.when(c == name, F.lit(code))
    return expr


def dash_rule(ref: Column, alt: Column, tagged: Column | None = None) -> Column:
    """Class by the dash rule: '-' REF is INS, '-' ALT is DEL, two single
    bases SBS, anything else MBS.  A non-null tagged type wins."""
    rule = (
        F.when(ref == "-", F.lit("INS"))
        .when(alt == "-", F.lit("DEL"))
        .when((F.char_length(ref) == 1) & (F.char_length(alt) == 1), F.lit("SBS"))
        .otherwise(F.lit("MBS"))
    )
    return rule if tagged is None else F.coalesce(tagged, rule)


def length_rule(ref: Column, alt: Column, tagged: Column | None = None) -> Column:
    """Class by allele lengths: longer ALT INS, shorter DEL, equal single
    bases SBS, equal longer MBS.  A non-null tagged type wins."""
    lr, la = F.char_length(ref), F.char_length(alt)
    rule = (
        F.when(la > lr, F.lit("INS"))
        .when(la < lr, F.lit("DEL"))
        .when(lr == 1, F.lit("SBS"))
        .otherwise(F.lit("MBS"))
    )
    return rule if tagged is None else F.coalesce(tagged, rule)


def mutation_end(start: Column, mutation_type: Column, ref: Column) -> Column:
    """1-based closed end: multi-base substitutions and deletions span REF."""
    return F.when(
        mutation_type.isin("MBS", "DEL"), start + F.char_length(ref) - 1
    ).otherwise(start)


def cut_allele(c: Column) -> Column:
    """Alleles are stored with at most 200 characters."""
    return F.substring(c, 1, MAX_ALLELE_LENGTH)
