"""Migrate a catalogue from a relational database to a warehouse."""

from datetime import date

from pyspark.sql.types import StructType

from reelworks.schemas import TABLE_SCHEMAS, to_ddl
from reelworks.sources.jdbc import Database
from reelworks.sources.warehouse import Warehouse


def import_database(warehouse: Warehouse, database: Database) -> list[date]:
    """Import the ``movie`` and ``genres`` tables and return the imported months.

    Columns are matched by name. Narrower numeric types are upcast, and missing columns are filled with null.
    """
    movie_schema, genres_schema = (
        StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table]))
        for table in ("movie", "genres")
    )
    months = [
        month
        for (month,) in database.query(
            "SELECT DISTINCT partition_month FROM movie"
        ).collect()
    ]
    if None in months:
        raise ValueError("some rows of movie have no partition_month")
    if months:
        warehouse.films.replace_months(
            database.read_in_parts("movie", database.even_parts("movie")).to(
                movie_schema
            )
        )
    warehouse.replace(
        "genres", database.query("SELECT * FROM genres").to(genres_schema)
    )
    return sorted(months)
