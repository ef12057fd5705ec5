"""crmflow: customer profiles and reverse-ETL delivery on Spark DataFrames.

The package turns a ticket shop's extracts (customers, orders, ticket lines,
catalogue, promoters) into one CRM profile per customer or guest, and delivers
those profiles through a resumable, append-only outbox.

Layout:

* ``sources``    - declared schemas and readers for the shop and sync tables.
* ``functions``  - ``Column -> Column`` expressions (ids, names, JSON flags, tags).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (identity, lines,
  roll-ups, outbox, quality checks, sales analytics, graphs, sketches).
* ``plans``      - composed jobs: profiles, delivery runs, incremental refresh.
* ``streaming``  - Structured Streaming versions of the order/receipt/customer feeds.
"""

from crmflow.options import ProfileOptions

__all__ = ["ProfileOptions"]
