"""Protein change parsing and amino-acid residue classes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter amino-acid codes (plus stop '*' and unknown '?') to one letter.
RESIDUE_CODES = {
    "Ala": "A", "Arg": "R", "Asn": "N", "Asp": "D", "Asx": "B", "Cys": "C",
    "Glu": "E", "Gln": "Q", "Glx": "Z", "Gly": "G", "His": "H", "Ile": "I",
    "Leu": "L", "Lys": "K", "Met": "M", "Phe": "F", "Pro": "P", "Ser": "S",
    "Thr": "T", "Trp": "W", "Tyr": "Y", "Val": "V", "*": "*", "?": "?",
}

# Physico-chemical class of each one-letter residue code.
RESIDUE_CLASSES = {
    "Aliphatic": "GAVLMI",
    "Polar": "STCPNQ",
    "Positive": "KRH",
    "Negative": "DE",
    "Aromatic": "FYW",
    "Stop": "*",
}

PROTEIN_CHANGE_PATTERN = r"^p\.([A-Za-z]+|\*)([0-9]+)([A-Za-z]+|\*|\?)$"


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def residue_letter(three_letter: Column) -> Column:
    return F.try_element_at(_literal_map(RESIDUE_CODES), three_letter)


def residue_class(letter: Column) -> Column:
    per_letter = {aa: name for name, letters in RESIDUE_CLASSES.items() for aa in letters}
    return F.try_element_at(_literal_map(per_letter), letter)


def class_change(from_class: Column, to_class: Column) -> Column:
    return (
        F.when(from_class == to_class, F.lit("Unchanged"))
        .when(from_class.isNotNull() & to_class.isNotNull(), F.concat(from_class, F.lit(" => "), to_class))
    )


def parse_protein_change(change: Column) -> dict[str, Column]:
    """Columns aa_position, aa_from/to_allele, aa_from/to_class, aa_class_change."""
    ok = change.rlike(PROTEIN_CHANGE_PATTERN)
    frm = F.when(ok, residue_letter(F.regexp_extract(change, PROTEIN_CHANGE_PATTERN, 1)))
    to = F.when(ok, residue_letter(F.regexp_extract(change, PROTEIN_CHANGE_PATTERN, 3)))
    pos = F.when(ok, (F.regexp_extract(change, PROTEIN_CHANGE_PATTERN, 2)).try_cast("long"))
    fc, tc = residue_class(frm), residue_class(to)
    return {
        "aa_position": pos,
        "aa_from_allele": frm,
        "aa_to_allele": to,
        "aa_from_class": fc,
        "aa_to_class": tc,
        "aa_class_change": class_change(fc, tc),
    }
