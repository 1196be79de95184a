"""Cell inventory decoders as native column expressions.

A cell is identified globally by its 15-character ``end_cell_id``: the MCC and
MNC (6 characters) followed by the cell id padded to 9 digits. The low byte
of the cell id is the *local id*, from which the band, carrier and counter
cell number are decoded.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.text import col_

# Band and carrier of each local cell id.
BAND_LOCAL_IDS = {
    "2300c1": [16, 17, 18, 22, 23, 24, 28, 29, 30],
    "2300c2": [19, 20, 21, 25, 26, 27, 102, 103, 104],
    "1800c1": [35, 36, 37, 41, 42, 43],
    "1800c2": [38, 39, 40, 44, 45, 46],
    "850c1": [48, 49, 50, 54, 55, 56],
    "850c2": [51, 52, 53, 57, 58, 59],
}
UNMAPPED = "unmapped"

# Counter cell number n (label "cNum<n>") of each local cell id.
CELL_NUMBERS = {
    16: 0, 17: 1, 18: 2, 19: 12, 20: 13, 21: 14, 22: 20, 23: 18, 24: 19, 25: 9,
    26: 10, 27: 11, 28: 8, 29: 17, 30: 26, 35: 3, 36: 4, 37: 5, 38: 33, 39: 34,
    40: 35, 45: 40, 46: 41, 48: 6, 49: 15, 50: 24, 51: 7, 52: 16, 53: 25, 54: 27,
    55: 28, 56: 29, 57: 30, 58: 31, 59: 32, 102: 21, 103: 22, 104: 23, 106: 49,
    107: 50,
}
NO_CELL_NUMBER = "NA"

# Sector label of each sector number; any other value is alpha.
SECTOR_LABELS = {"1": "alpha", "4": "alpha", "2": "beta", "5": "beta", "3": "gamma", "6": "gamma"}
DEFAULT_SECTOR = "alpha"

# Site-type tokens that name a small cell in sectorName, tried in this order.
SMALL_CELL_TOKENS = ["-ISC-", "-OSC-", "-ESC-", "-IBS-"]


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def end_cell_id(ecgi="ecgi", cell_id="cell_id") -> Column:
    """MCC+MNC (first six characters of the ECGI) followed by the cell id padded to nine.

    A longer cell id is cut to its first nine characters; a NULL part gives NULL.
    """
    return F.concat(F.substring(col_(ecgi), 1, 6), F.lpad(col_(cell_id), 9, "0"))


def site_city_code(sap_id="sap_id") -> Column:
    """Third ``-``-separated token of the site id (the city code); NULL when absent."""
    return F.get(F.split(col_(sap_id), "-"), 2)


def local_id(cell="end_cell_id") -> Column:
    """Characters 7-15 of the global cell id as a number, modulo 256.

    NULL unless all nine characters are digits.
    """
    digits = F.substring(col_(cell), 7, 9)
    return F.when(digits.rlike("^[0-9]{9}$"), (digits.cast("long") % 256).cast("int"))


def band(local) -> Column:
    """Band and carrier, ``unmapped`` for any other id or NULL."""
    lookup = _literal_map((i, b) for b, ids in BAND_LOCAL_IDS.items() for i in ids)
    return F.coalesce(F.try_element_at(lookup, col_(local)), F.lit(UNMAPPED))


def coarse_band(local) -> Column:
    """Band without the carrier suffix (``2300``, ``1800``, ``850``) or ``unmapped``."""
    lookup = _literal_map((i, b.split("c")[0]) for b, ids in BAND_LOCAL_IDS.items() for i in ids)
    return F.coalesce(F.try_element_at(lookup, col_(local)), F.lit(UNMAPPED))


def cell_number(local) -> Column:
    """Counter cell number ``cNum<n>``, ``NA`` for any other id or NULL."""
    lookup = _literal_map((i, f"cNum{n}") for i, n in CELL_NUMBERS.items())
    return F.coalesce(F.try_element_at(lookup, col_(local)), F.lit(NO_CELL_NUMBER))


def sector_id(sector="sector") -> Column:
    """``alpha``, ``beta`` or ``gamma`` from the exact sector text; ``alpha`` otherwise."""
    return F.coalesce(
        F.try_element_at(_literal_map(SECTOR_LABELS.items()), col_(sector)), F.lit(DEFAULT_SECTOR)
    )


def ne_name(sap_id="sap_id", enb_name="enb_name") -> Column:
    """Network element name: small cells are ``site-node``, other sites keep the site id."""
    sap, enb = col_(sap_id), col_(enb_name)
    small = (
        sap.contains("ISC")
        | sap.contains("OSC")
        | (sap.contains("ESC") & (enb.startswith("SMC") | enb.startswith("SWC")))
    )
    return F.when(small, F.concat(sap, F.lit("-"), enb)).otherwise(sap)


def sector_name(ne="ne_name", sector_label="sectorID") -> Column:
    """Sector label by site type; the first matching rule wins.

    Macro sites (``-ENB-``) keep the circle/city prefix and the site number;
    small-cell sites repeat their type token; any other site appends the label.
    """
    ne, sec = col_(ne), col_(sector_label)
    expr = F.when(
        ne.contains("-ENB-"),
        F.concat(F.substring(ne, 1, 10), F.substring(ne, 15, 10), F.lit("-MACRO-"), sec),
    )
    for token in SMALL_CELL_TOKENS:
        expr = expr.when(ne.contains(token), F.concat(ne, F.lit(token), sec))
    return expr.otherwise(F.concat(ne, F.lit("-"), sec))
