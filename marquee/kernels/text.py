"""Text functions with no built-in Spark equivalent."""

import pandas as pd


def title_case(texts: pd.Series) -> pd.Series:
    """Convert strings to Unicode title case, preserving nulls."""
    return texts.str.title()
