import datetime as dt
import math
from cabmetrics.schema import TRIP_COLUMNS
from cabmetrics.sources.csv import read_csv, write_csv
from helpers import trip, trips_df

HEADER = ",".join(TRIP_COLUMNS)


def bag(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.select(*TRIP_COLUMNS).collect()), key=repr)


def test_csv_round_trip_loses_nothing(spark, work):
    rows = [trip("007", "2023-02-02 10:00:00.123456"), trip("NA", "2023-02-03 10:00"),
            trip("00123", "2023-02-03 11:00", company='A, "B" Inc'),
            trip("1E5", "2023-02-03 12:00", company="Line one\nline two"),
            trip("sp", "2023-02-03 13:00", company="  Padded Cab  "),
            trip("nfd", "2023-02-03 14:00", company="Café Taxi"),
            trip("nan", "2023-02-03 15:00", tips=float("nan"), company=None, taxi=None),
            trip("nulls", "2023-02-03 16:00", tips=None, end=None, seconds=None)]
    df = trips_df(spark, rows)
    path = f"{work}/handoff"
    write_csv(df, path)
    write_csv(df, path)  # replacing the previous file
    assert bag(read_csv(spark, path)) == bag(df)


def extracts(spark, files):
    rows = []
    for name, lines in files.items():
        for i, rec in enumerate(lines):
            rows.append((name, i, rec))
    return spark.createDataFrame(rows, "extract_file string, line_no bigint, record string")


# Records made up for the test; CUT, IMPOSSIBLE and FRACTION are deliberately corrupted.
GOOD = "k1,t1,2023-01-05 10:15:00+00:00,2023-01-05 10:28:00+00:00,780.0,2.5,8.0,,12.25,2.0,0.0,0.0,14.25,Cash,Acme Cab"
QUOTED = 'k2,t2,2023-01-05 11:00:00+00:00,2023-01-05 11:10:00+00:00,600,1.5,8.0,32.0,9.0,0.0,0.0,0.0,9.0,Cash,"Harbor ""Blue"" Cab,\nInc"'
CUT = "k3,t3,2023-01-05 12:00:00+00:00,2023-01-05"
IMPOSSIBLE = "k4,t4,2023-02-30 25:00:00+00:00,2023-01-05 11:10:00+00:00,600,1.5,8.0,32.0,9.0,0.0,0.0,0.0,9.0,Cash,Acme Cab"
FRACTION = "k5,t5,2023-01-05 12:00:00+00:00,2023-01-05 12:01:00+00:00,60.5,1.5,8.0,32.0,9.0,0.0,0.0,0.0,9.0,Cash,Acme Cab"
NO_START = "k6,t6,,2023-01-05 12:01:00+00:00,60,1.5,8.0,32.0,9.0,0.0,0.0,0.0,9.0,Cash,Acme Cab"
NEGATIVE = "k7,t7,2023-01-05 12:00:00+00:00,2023-01-05 12:01:00+00:00,60,1.5,8.0,32.0,-9.0,0.0,0.0,0.0,9.0,Cash,Acme Cab"
