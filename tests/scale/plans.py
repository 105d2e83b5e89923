"""Helpers for inspecting Spark query plans."""

import re
from contextlib import redirect_stdout
from io import StringIO


def get_physical_plan(df):
    """Return a DataFrame's physical plan, root operator first, with expression IDs removed."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return re.sub(r"#\d+L?", "", output.getvalue())
