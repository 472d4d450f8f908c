"""Defaults of the planning computation, all overridable per call."""

from __future__ import annotations

# The four raw columns that planning needs, matched exactly including case.
REQUIRED_COLUMNS = ("Acquisition_Cost", "ROI", "Channel_Used", "Date")

# Text that counts as a missing value in the raw planning fields, compared
# exactly (no trimming, case-sensitive). These are the default missing-value
# tokens of the common CSV readers the exports come from.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DEFAULT_ALPHA = 0.1  # ridge penalty on the channel coefficients
DEFAULT_BASE_SPEND = 100.0  # spend at which marginal ROI is benchmarked
DEFAULT_BUDGET = 1_000_000.0  # budget of the unsegmented plan, USD
