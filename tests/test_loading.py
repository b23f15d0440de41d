"""Tests for batch loading from text files. All lines, including malformed ones, are synthetic."""

import pytest

from reelmill.errors import InvalidInputError, MissingInputError
from reelmill.jobs import loading
from reelmill.operators.catalog import sample_titles, filter_titled_movies
from reelmill.plans.catalog import catalog_sample
from reelmill.plans.inputs import DataFolder
from reelmill.sources.exports import MOVIES, read_export
from tests.comparison import collect_sorted_rows
from tests.made_up import write_exports


@pytest.fixture
def exports(tmp_path):
    return write_exports(tmp_path / "exports")


def read_parquet_rows(spark, data_dir, table_name):
    return collect_sorted_rows(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def test_load_preserves_raw_values(spark, exports, tmp_path):
    profile = collect_sorted_rows(loading.load_all(spark, exports, str(tmp_path)))
    assert read_parquet_rows(spark, tmp_path, "ratings") == [
        (" 1", "10", "2", "200"),
        ("1", "10", "4.5", "100"),
        ("1,10,5,300", None, None, None),
        ("2", None, "n/a", None),
    ]
    assert read_parquet_rows(spark, tmp_path, "movies") == [
        ("010", '"Été: again ', None),
        ("10", "Kiln, The (1998)", "Drama|War"),
        ("11", None, "Drama"),
    ]
    assert read_parquet_rows(spark, tmp_path, "titles") == [
        (None, "Keyless", None, None, None),
        ("tt1", '"Open', "1998", "Drama", "7.5"),
        ("tt1", '"Open', "1998", "Drama", "8"),
        ("tt2", "Unrated", None, None, None),
    ]
    assert len(profile) == 12
    assert ("movies", "title", 3, 1, 2, 28) in profile


def test_reload_overwrites_only_output_tables(spark, exports, tmp_path):
    first_profile = collect_sorted_rows(loading.load_all(spark, exports, str(tmp_path)))
    assert (
        collect_sorted_rows(loading.load_all(spark, exports, str(tmp_path)))
        == first_profile
    )
    assert (tmp_path / "exports" / "movies.dat").exists()


def test_missing_export_fails_before_writing_output(spark, exports, tmp_path):
    (tmp_path / "exports" / "title.ratings.tsv").unlink()
    with pytest.raises(MissingInputError, match="title.ratings.tsv"):
        loading.load_all(spark, exports, str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    for name, ids in (("b.dat", range(300, 900)), ("a.dat", range(300))):
        (tmp_path / name).write_text("".join(f"{i}::Title\n" for i in ids))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    lines = read_export(session, str(tmp_path), MOVIES)
    assert collect_sorted_rows(lines.select("line_no", "movieId")) == [
        (i + 1, str(i)) for i in range(900)
    ]


def test_catalog_keeps_last_line_per_movie_id(spark, exports, tmp_path):
    catalog = loading.load_catalog(spark, f"{exports}/movies.dat", str(tmp_path))
    assert collect_sorted_rows(catalog) == [
        (10, '"Été: again ', []),
        (11, None, ["Drama"]),
    ]
    loading.load_movies(spark, f"{exports}/movies.dat", str(tmp_path))
    for source in ("exports/movies.dat", "movies.parquet", "catalog.parquet"):
        assert collect_sorted_rows(
            loading.read_catalog(spark, str(tmp_path / source))
        ) == collect_sorted_rows(catalog)


def test_check_movies_summarizes_loaded_table(spark, exports, tmp_path):
    loading.load_movies(spark, f"{exports}/movies.dat", str(tmp_path))
    report = loading.check_movies(spark, f"{tmp_path}/movies.parquet")
    assert report.columns == ["movieId", "title", "genres"]
    assert collect_sorted_rows(report.figures) == [(3, 1, 0, 0)]
    assert report.preview.count() == 3


def test_check_movies_reports_missing_columns(spark, odd_dir):
    with pytest.raises(InvalidInputError, match="movieId.*title"):
        loading.check_movies(spark, f"{odd_dir}/item_factors.parquet")


def test_validation_writes_current_ratings_and_rejected_lines(spark, exports, tmp_path):
    statuses = loading.validate_ratings(spark, f"{exports}/ratings.dat", str(tmp_path))
    assert dict(collect_sorted_rows(statuses.select("line_no", "status"))) == {
        1: "superseded",
        3: "current",
        4: "bad_movie_id",
        5: "bad_user_id",
    }
    latest_ratings = spark.read.parquet(f"{tmp_path}/current_ratings.parquet")
    assert collect_sorted_rows(
        latest_ratings.select("user_id", "movie_id", "rating")
    ) == [(1, 10, 2.0)]
    assert read_parquet_rows(spark, tmp_path, "rejected_ratings") == [
        (4, "2::::n/a", "bad_movie_id"),
        (5, "1,10,5,300", "bad_user_id"),
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    movies = DataFolder(spark, odd_dir).export(MOVIES)
    sample = collect_sorted_rows(catalog_sample(spark, odd_dir))
    assert (
        len(set(sample) & set(collect_sorted_rows(filter_titled_movies(movies)))) == 10
    )
    assert collect_sorted_rows(sample_titles(movies.repartition(7))) == sample
    assert collect_sorted_rows(sample_titles(movies, seed=1)) != sample


def test_catalog_keeps_last_title_across_files_of_unequal_size(spark, tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "movies.dat").mkdir(parents=True)
    for name in ("ratings.dat", "title.basics.tsv", "title.ratings.tsv"):
        (export_dir / name).write_text("")
    filler_lines = "".join(f"{movie}::Other::Drama\n" for movie in range(2, 500))
    (export_dir / "movies.dat" / "a").write_text("1::Old::Drama\n")
    (export_dir / "movies.dat" / "b").write_text(f"1::New::Drama\n{filler_lines}")
    loading.load_all(spark, str(export_dir), str(tmp_path))
    for table in ("movies", "catalog"):
        catalog = loading.read_catalog(spark, f"{tmp_path}/{table}.parquet")
        assert collect_sorted_rows(catalog.filter("movie_id = 1").select("title")) == [
            ("New",)
        ]
