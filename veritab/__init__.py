"""veritab: data-quality verification, profiling, constraint suggestion and
curation of financial-statement tables, built on Spark DataFrames.

The public API takes and returns DataFrames and never creates a session:

* ``Check`` / ``verify`` / ``verification_report`` - declare constraints and
  measure them all in one scan of a table.
* ``profile`` / ``suggest`` - profile every column and turn the profile into
  suggested constraints.
* ``veritab.plans`` - the filing, number, concept and presentation jobs.
"""

from veritab.operators.checks import Check, CheckLevel
from veritab.operators.verify import VerificationResult, verification_report, verify

__all__ = ["Check", "CheckLevel", "VerificationResult", "verification_report", "verify"]
