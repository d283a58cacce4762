"""creditlake: a Spark pipeline for monthly customer credit records.

Raw credit files land in a bronze layer, are cleaned into one typed row per
customer and month (silver), and are modelled as a star schema (gold) that
feeds portfolio dashboards.  Every step is a DataFrame transformation that
Spark plans, partitions and shuffles; nothing is collected to the driver.

Subpackages:

* ``functions``  - column expressions shared by every layer (missing-value
  tokens, strict number parsing, month numbers, content hash keys).
* ``operators``  - reusable DataFrame operators (cleaning rules, ordered
  deduplication, per-group fills, dimension builders, star join).
* ``sources``    - reading raw files and tables, writing and reading the
  Parquet layers.
* ``plans``      - the credit-specific jobs: silver, gold, dashboard queries,
  data-quality reports and the end-to-end refresh.
"""

__version__ = "0.1.0"
