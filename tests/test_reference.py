"""Reference-data jobs against their reference SQL."""

from lakeloader.plans import reference
from lakeloader.plans import reference_sql as ref

from .compare import assert_same


def test_reference_dimensions(spark, sf):
    assert_same(reference.reference_dimensions(spark, sf), sf, ref.REFERENCE_DIMENSIONS_SQL)


def test_reference_codes(spark, sf):
    assert_same(reference.reference_codes(spark, sf), sf, ref.REFERENCE_CODES_SQL)


def test_codes_link_to_one_dimension_row_each(spark, sf):
    dims = reference.reference_dimensions_of(reference.read_ref_codes(spark, sf))
    codes = reference.code_history(reference.read_ref_codes(spark, sf))
    apps = dims.filter("dimension = 'Src_App'").select("pk_hash")
    types = dims.filter("dimension = 'Rfrnc_Type'").select("pk_hash")
    assert apps.count() == apps.distinct().count()
    assert codes.join(apps, codes.app_key == apps.pk_hash, "left_anti").count() == 0
    assert codes.join(types, codes.type_key == types.pk_hash, "left_anti").count() == 0


def test_catalogue_equals_sql(spark, sf):
    assert_same(reference.reference_code_catalogue(spark, sf), sf, ref.REFERENCE_CODE_CATALOGUE_SQL)


def test_stored_dimension_rows_keep_their_description(spark, sf):
    """Two loads in turn give the rows that reading both months at once gives."""
    feed = reference.read_ref_codes(spark, sf).filter("effective_dttm < '2021-09-01'")
    first, second = feed.filter("effective_dttm < '2021-08-01'"), feed.filter("effective_dttm >= '2021-08-01'")
    for rows in (reference.application_rows, reference.type_rows):
        in_turn = reference.insert_if_absent(rows(first), rows(second), ["pk_hash"])
        at_once = reference.first_described(feed, rows).select(*in_turn.columns)
        assert sorted(map(str, in_turn.collect())) == sorted(map(str, at_once.collect()))
