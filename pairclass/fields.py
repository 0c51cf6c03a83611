"""Names and kinds of the fields of a residue-pair record.

A delivered pair record carries fifteen precomputed features and a contact
class as raw text. The header file of a delivery names them; in tables each
field becomes a column named by :func:`column_name`.
"""

from __future__ import annotations

# Header-file field names with their declared kinds, in file order; the class
# is last. Used where a query reads pair records without the header file.
PAIR_FIELDS = [
    ("separation", "integer"),
    ("AA_freq_global_Y", "real"),
    ("AA_freq_global_W", "real"),
    ("PredSA_freq_global_0", "real"),
    ("PredSS_freq_global_H", "real"),
    ("propensity", "real"),
    ("PSSM_r1_-1_D", "integer"),
    ("PSSM_r1_0_L", "integer"),
    ("PSSM_r1_4_N", "integer"),
    ("PSSM_r1_4_A", "integer"),
    ("PSSM_central_-1_V", "integer"),
    ("PSSM_central_2_K", "integer"),
    ("PSSM_r2_1_G", "integer"),
    ("PredSS_r1_0", "nominal"),
    ("PredCN_central_0", "integer"),
    ("class", "nominal"),
]

# The fields a classifier is trained on, as the preparation job keeps them
# (header-file names; the job keeps them in the header's order).
CHOSEN_HEADER_NAMES = [
    "PSSM_r1_-1_D",
    "PSSM_r1_4_N",
    "AA_freq_global_Y",
    "PSSM_central_-1_V",
    "PredSA_freq_global_0",
    "PSSM_r1_4_A",
    "class",
]

# Letters of the twenty standard amino acids.
AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"

# Items of the nominal secondary-structure field.
SECONDARY_STRUCTURE = ["H", "E", "C"]

LABEL = "class"


def column_name(header_name: str) -> str:
    """Column for a header field: lower case, with '-' written as 'm'."""
    return header_name.lower().replace("-", "m")


TEXT_COLUMNS = [column_name(n) for n, _ in PAIR_FIELDS]
FEATURE_COLUMNS = TEXT_COLUMNS[:-1]
KIND = {column_name(n): k for n, k in PAIR_FIELDS}

# Chosen features in header order (the label excluded).
CHOSEN = [c for c in FEATURE_COLUMNS if c in {column_name(n) for n in CHOSEN_HEADER_NAMES}]
REAL_CHOSEN = [c for c in CHOSEN if KIND[c] == "real"]
INT_CHOSEN = [c for c in CHOSEN if KIND[c] == "integer"]

# Numeric features (all but the nominal secondary-structure one).
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if KIND[c] in ("integer", "real")]

PAIR_KEY = "pair_id"
