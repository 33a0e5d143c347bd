"""Small made-up feed files for tests (not real calls)."""

FILE_A = (
    "feeds/2024/01/01/a.csv.gz",
    [
        "address,type,time,lat,lon,location,id",
        '1 Elm St,Brush Fire,01/01/2024 10:00:00,47.1,-122.1,"(47.1, -122.1)",X1',
        "2 Elm St,Aid Response,01/01/2024 11:00:00,47.2,-122.2,,X2",
        "bad,line,with,too,many,fields,X9,extra",
    ],
)
FILE_B = (
    "feeds/2024/01/02/b.csv.gz",
    [
        "address,type,time,lat,lon,location,id",
        "3 Elm St,Car-Fire,01/02/2024 09:00:00,,,,X3",
        "2 Elm St,Structure Fire,01/02/2024 12:00:00,,,,X2",
        "no id here,Aid Response,01/02/2024 12:30:00,,,,",
    ],
)
FILE_C = (
    "feeds/2024/01/03/c.csv.gz",
    [
        "X4 header-like first line",
        # X1 stops being a fire call: its only day (01/01/2024) must lose its document.
        "1 Elm St,Aid Response,01/01/2024 10:00:00,,,,X1",
        # X3 moves to another day.
        "3 Elm St,Car-Fire,01/04/2024 09:00:00,,,,X3",
    ],
)
ALL_FILES = [FILE_A, FILE_B, FILE_C]


def feed_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_file string, line_no bigint, line string")
