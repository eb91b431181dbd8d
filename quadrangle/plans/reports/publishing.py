"""Publish reports and computed columns to a warehouse's catalog database.

No data is materialized. The views are evaluated on read, so they reflect appends and reloads
without being republished. Each view publisher returns the qualified name of its view.
"""

import logging

from quadrangle.model.tables import CAMPUS_EVENT, TABLES
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.reports import definitions
from quadrangle.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_event_ranking(warehouse: Warehouse) -> str:
    """Publish the view ``event_ranking``."""
    tables = _register_tables(warehouse, "feedback", "campus_event", "organizer")
    aggregates_subquery = f"({definitions.FEEDBACK_AGGREGATES.format(**tables)})"
    query = definitions.EVENT_RANKING.format(tallies=aggregates_subquery, **tables)
    return _publish_view(warehouse, "event_ranking", query)


def publish_student_profile(warehouse: Warehouse) -> str:
    """Publish the view ``student_profile``."""
    tables = _register_tables(
        warehouse, "student", "registration", "campus_event", "feedback"
    )
    return _publish_view(
        warehouse, "student_profile", definitions.STUDENT_PROFILE.format(**tables)
    )


def publish_computed_columns(warehouse: Warehouse) -> str:
    """Publish ``fn_TotalRegistrations`` and the view ``event``, which adds duration and registration count."""
    tables = _register_tables(warehouse, "campus_event", "registration")
    function_name = warehouse.qualified("fn_TotalRegistrations")
    body = definitions.TOTAL_REGISTRATIONS_FUNCTION.format(**tables)
    warehouse.spark.sql(f"CREATE OR REPLACE FUNCTION {function_name} {body}")
    query = f"""
        SELECT {", ".join(CAMPUS_EVENT.columns)},
               {definitions.DURATION_MINUTES} AS duration_minutes,
               {function_name}(event_id) AS total_registrations
        FROM {tables["campus_event"]}
    """
    return _publish_view(warehouse, "event", query)


def publish_all(warehouse: Warehouse) -> None:
    """Register the tables, SQL function and views of a fully loaded warehouse in the catalog."""
    _register_tables(warehouse, *TABLES)
    publishers = (
        publish_computed_columns,
        publish_event_ranking,
        publish_student_profile,
    )
    map_concurrently(warehouse.spark, lambda publish: publish(warehouse), publishers)


def _register_tables(warehouse: Warehouse, *table_names: str) -> dict[str, str]:
    return dict(
        zip(
            table_names,
            map_concurrently(warehouse.spark, warehouse.register, table_names),
        )
    )


def _publish_view(warehouse: Warehouse, name: str, query: str) -> str:
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.qualified(name)} AS {query}"
    )
    log.info("published the view %s", warehouse.qualified(name))
    return warehouse.qualified(name)
