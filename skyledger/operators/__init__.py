"""DataFrame -> DataFrame operators.

Operators that reject rows keep them in the same frame with a non-NULL
``reason_code`` (and the ``stage`` that rejected them), so a chain of steps is
one linear plan and rows are never lost between outputs.
"""
