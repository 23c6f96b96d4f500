"""transitlake: public-transport trip analytics on Spark.

Raw trip batches (one CSV file per operator feed and month) are typed,
repaired and enriched with built-in DataFrame expressions; storage areas are
managed as tables (pending work, retention, archives); reports, sketches,
graph and learning jobs run as ordinary Spark plans.
"""

from transitlake.session import build_session, run_folder, load_table

__all__ = ["build_session", "run_folder", "load_table"]
