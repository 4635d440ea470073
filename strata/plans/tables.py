"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema fixes each column's type up front (a file that drifts is
noticed at the reader, not deep inside a job) and spares Spark the footer read that
schema discovery costs on every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strata.runtime import table_path

_I, _L, _D, _S, _T = IntegerType(), LongType(), DoubleType(), StringType(), TimestampNTZType()


def _schema(spec: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' with short type names."""
    types: dict[str, DataType] = {"int": _I, "long": _L, "double": _D, "string": _S, "ts": _T, "date": DateType()}
    fields = []
    for item in spec.split(","):
        name, t = item.split()
        fields.append(StructField(name, types[t], True))
    return StructType(fields)


TRIPS = _schema(
    "VendorID int, tpep_pickup_datetime ts, tpep_dropoff_datetime ts, passenger_count long, trip_distance double,"
    "RatecodeID long, store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type long,"
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,"
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)
ZONES = _schema("LocationID int, Borough string, Zone string, service_zone string")
RATINGS = _schema("userId long, movieId long, rating double, timestamp long")
MOVIES = _schema("movieId long, title string, genres string")
PROPERTY_SALES = _schema(
    "id_mutation string, date_mutation date, numero_disposition string, nature_mutation string,"
    "valeur_fonciere double, adresse_numero long, adresse_nom_voie string, code_postal string,"
    "code_commune string, nom_commune string, code_departement string, id_parcelle string, type_local string,"
    "surface_reelle_bati double, nombre_pieces_principales long, surface_terrain double, longitude double,"
    "latitude double"
)
ACCIDENTS = _schema(
    "Num_Acc long, jour long, mois long, an long, hrmn string, lum long, dep string, com string, agg long,"
    "int long, atm long, col long, adr string, lat string, long string"
)
ACCIDENT_PLACES = _schema(
    "Num_Acc long, catr long, voie string, circ long, nbv long, vosp long, prof long, plan long, surf long,"
    "infra long, situ long, vma long"
)
ACCIDENT_VEHICLES = _schema(
    "Num_Acc long, id_vehicule string, num_veh string, senc long, catv long, obs long, obsm long, choc long,"
    "manv long, motor long"
)
ACCIDENT_USERS = _schema(
    "Num_Acc long, id_usager string, id_vehicule string, num_veh string, place long, catu long, grav long,"
    "sexe long, an_nais long, trajet long, secu1 long, locp long, actp string, etatp long"
)
STATIONS = StructType(
    list(_schema("station_id long, stationCode string, name string, lat double, lon double, capacity long").fields)
    + [StructField("rental_methods", ArrayType(_S), True)]
)
_BIKE_TYPES = ArrayType(StructType([StructField("mechanical", _L), StructField("ebike", _L)]))
_REPORT = StructType(
    list(_schema("station_id long, stationCode string, num_bikes_available long, num_docks_available long").fields)
    + [StructField("num_bikes_available_types", _BIKE_TYPES)]
    + list(_schema("is_installed long, is_renting long, is_returning long, last_reported long").fields)
)
STATION_STATUS = StructType(
    [
        StructField("last_updated", _L),
        StructField("ttl", _L),
        StructField("data", StructType([StructField("stations", ArrayType(_REPORT))])),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "trips": TRIPS,
    "zones": ZONES,
    "ratings": RATINGS,
    "movies": MOVIES,
    "property_sales": PROPERTY_SALES,
    "accidents": ACCIDENTS,
    "accident_places": ACCIDENT_PLACES,
    "accident_vehicles": ACCIDENT_VEHICLES,
    "accident_users": ACCIDENT_USERS,
    "stations": STATIONS,
    "station_status": STATION_STATUS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
