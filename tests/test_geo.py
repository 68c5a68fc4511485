"""Geolocation: provider fallback per record, cache semantics, column placement."""

from lmstrail.operators import geo
from tests.builders import at, log, tables

PRIMARY_FULL = '{"country": "US", "region": "NY", "city": "Albany", "org": "AS1 Net"}'
FALLBACK_FULL = ('{"success": true, "country_code": "CA", "region": "ON", "city": "Ottawa", '
                 '"connection": {"isp": "F-Isp", "org": "F-Org"}}')


def resolve(spark, responses, ips):
    t = tables(spark, geo_responses=responses)
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    return {r.ip: r for r in geo.resolve_from_responses(df, t.geo_responses).collect()}


def test_primary_record_wins_even_with_missing_fields(spark):
    r = resolve(spark, [("a", "primary", 200, '{"country": "US", "org": null}'), ("a", "fallback", 200, FALLBACK_FULL)], ["a"])["a"]
    assert (r.country, r.region, r.city, r.isp, r.provider) == ("US", None, None, None, "primary")


def test_empty_object_blocks_the_fallback(spark):
    r = resolve(spark, [("a", "primary", 200, "{}"), ("a", "fallback", 200, FALLBACK_FULL)], ["a"])["a"]
    assert (r.country, r.provider) == (None, "primary")


def test_unusable_primary_falls_back_to_the_whole_fallback_record(spark):
    # made-up provider bodies: rate limited, transport failure, junk text, a JSON array
    for status, body in [(429, PRIMARY_FULL), (None, None), (200, "oops"), (200, "[1]"), (200, '{"country": "US"')]:
        r = resolve(spark, [("a", "primary", status, body), ("a", "fallback", 200, FALLBACK_FULL)], ["a"])["a"]
        assert (r.country, r.region, r.city, r.isp, r.provider) == ("CA", "ON", "Ottawa", "F-Isp", "fallback")


def test_fallback_isp_falls_back_to_org_and_success_must_be_boolean(spark):
    body = '{"success": true, "country_code": "CA", "connection": {"isp": "", "org": "F-Org"}}'
    assert resolve(spark, [("a", "fallback", 200, body)], ["a"])["a"].isp == "F-Org"
    for success in ['"true"', "1", "false"]:
        r = resolve(spark, [("a", "fallback", 200, '{"success": %s, "country_code": "CA"}' % success)], ["a"])["a"]
        assert (r.country, r.provider) == (None, None)
    r = resolve(spark, [("a", "fallback", 200, '{"success": true, "city": "X", "connection": "n/a"}')], ["a"])["a"]
    assert (r.city, r.isp, r.provider) == ("X", None, "fallback")


def test_no_response_is_a_failure(spark):
    r = resolve(spark, [], ["a"])["a"]
    assert (r.country, r.provider) == (None, None)


def test_cache_hits_failures_and_empty_ips(spark):
    t = tables(
        spark,
        geo_cache=[("a", None, None, None, None, None), ("b", "US", "", "Albany", "I", "primary")],
        geo_responses=[("a", "primary", 200, PRIMARY_FULL), ("c", "primary", 200, PRIMARY_FULL)],
        web_logs=[log(at(0), ip=ip) for ip in ["a", "b", "c", "", None, "c"]],
    )
    ips = geo.ips_to_locate(t.web_logs, "remote_ip")
    found = {r.ip: r for r in geo.lookup(ips, t.geo_cache, t.geo_responses).collect()}
    assert set(found) == {"a", "b", "c"}
    assert found["a"].provider is None and found["c"].city == "Albany"
    retried = {r.ip: r for r in geo.lookup(ips, t.geo_cache, t.geo_responses, retry_failed=True).collect()}
    assert retried["a"].provider == "primary"
    enriched = geo.enrich(t.web_logs, t.geo_cache, t.geo_responses)
    assert enriched.count() == 6
    cols = enriched.columns
    assert cols[cols.index("remote_ip") + 1: cols.index("remote_ip") + 5] == ["country", "region", "city", "isp"]
    empty = [r for r in enriched.collect() if r.remote_ip in ("", None)]
    assert all(r.country is None for r in empty)


def test_malformed_json_is_refused(spark):
    # made-up broken bodies: single quotes, a raw tab inside a string, an unknown escape
    for body in ["{'country': 'US'}", '{"country": "U\tS"}', '{"country": "\\x"}', '{"country": "US"} x']:
        r = resolve(spark, [("a", "primary", 200, body), ("a", "fallback", 200, FALLBACK_FULL)], ["a"])["a"]
        assert r.provider == "fallback", body
    fine = '{"country": "it\'s \\"US\\" \\u0041",\n\t"city": ""}'
    assert resolve(spark, [("a", "primary", 200, fine)], ["a"])["a"].country == "it's \"US\" A"
