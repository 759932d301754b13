"""CSV files by header name, and the imports built on them."""

import datetime as dt

import pytest

from cinerank.plans import imports
from cinerank.sources import csv_files
from cinerank.sources.tables import read_catalog


def _file(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_catalog_files_with_their_own_column_orders(spark, tmp_path):
    # made-up catalogue rows: line breaks, backslashes, doubled quotes, spaces, empty and missing text
    source = tmp_path / "movies"
    _file(source, "a.csv", 'genres,title,movieId\nDrama,"Harbor, The\nReturn (1999)",10\n,"",20\n"a\\",  Salt \\ "Iron" ,30\n')
    _file(source, "b.csv", '\ufeffmovieId,year,title,genres\n40,2001,"Say ""Go"", Now",Comedy|Drama\n0,1,zero,x\nx,1,word,x\n99999999999,1,large,x\n')
    _file(source, "c.csv", "title,genres,movieId\n")
    rows = imports.import_catalog(spark, str(source), str(tmp_path / "table"))
    assert sorted(map(tuple, rows.collect())) == [
        (10, "Harbor, The\nReturn (1999)", "Drama"), (20, "", ""), (30, '  Salt \\ "Iron" ', "a\\"), (40, 'Say "Go", Now', "Comedy|Drama")]


def test_empty_text_differs_from_a_missing_one(spark, tmp_path):
    folder = _file(tmp_path / "movies", "a.csv", 'movie_id,title,genres\n1,"",\n')
    assert tuple(read_catalog(spark, folder, fmt="csv").first()) == (1, "", None)


def test_a_header_without_a_needed_column_stops_the_import(spark, tmp_path):
    source = tmp_path / "movies"
    _file(source, "a.csv", "genres,title,movieId\nDrama,a,1\n")
    _file(source, "b.csv", "genres,name,movieId\nDrama,a,1\n")
    with pytest.raises(ValueError, match="b.csv has no column title"):
        imports.import_catalog(spark, str(source), str(tmp_path / "table"))


def test_ratings_are_validated_and_the_rest_set_aside(spark, tmp_path):
    # made-up votes: a repeat, a re-vote, and one row for each rule that can be broken
    source = tmp_path / "ratings"
    _file(source, "a.csv", "timestamp,rating,movieId,userId\n60,4.5,10,1\n60,4.5,10,1\n,4.5,10,1\n60,9,10,1\n60,,10,1\n")
    _file(source, "b.csv", "userId,movieId,rating,timestamp\n1,10,4.5,60\n1,10,2,120\n1.5,10,4,60\n2,,4,60\n")
    rows = imports.import_ratings(spark, str(source), str(tmp_path / "table"), str(tmp_path / "rejected"))
    epoch = dt.datetime(1970, 1, 1)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (1, 10, 4.5, epoch + dt.timedelta(minutes=1)), (1, 10, 2.0, epoch + dt.timedelta(minutes=2)), (1, 10, 4.5, None)], key=str)
    rejected = spark.read.parquet(str(tmp_path / "rejected")).select("userId", "movieId", "rating", "timestamp", "reason")
    assert sorted(map(tuple, rejected.collect()), key=str) == sorted([
        ("1", "10", "9", "60", "rating"), ("1", "10", None, "60", "rating"), ("1.5", "10", "4", "60", "user_id"), ("2", None, "4", "60", "movie_id")], key=str)


def test_headers_are_found_without_sorting_lines(spark, scratch):
    for name, header in (("a", "movieId,title"), ("b", "title,movieId")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("\n".join([header, *("1,x" for _ in range(30_000))]))
    group = "headers"
    spark.sparkContext.setJobGroup(group, "reading headers")
    found = csv_files.headers(spark, scratch)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {header: len(files) for header, files in found.items()} == {"movieId,title": 1, "title,movieId": 1}
    stages = [stage for job in jobs for stage in spark.sparkContext.statusTracker().getJobInfo(job).stageIds]
    assert len(stages) == 1  # nothing is grouped
