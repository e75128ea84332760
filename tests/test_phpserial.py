"""The serialized-array scanner: top-level keys and values only, byte lengths, bad input."""

from __future__ import annotations

from audiencekit.functions.phpserial import array_keys, array_values, registry_fields


def test_top_level_keys_in_order_ignoring_nested_ones():
    value = 'a:2:{s:7:"pa_size";a:2:{s:4:"name";s:7:"pa_size";s:8:"position";i:0;}s:6:"finish";a:1:{s:4:"name";s:6:"finish";}}'
    assert array_keys(value) == ["pa_size", "finish"]


def test_lengths_count_utf8_bytes():
    assert array_keys('a:1:{s:7:"größe";a:0:{}}') == ["größe"]
    assert array_keys('a:1:{s:5:"größe";a:0:{}}') is None


def test_empty_truncated_and_junk_give_none_or_nothing():
    assert array_keys("a:0:{}") == []
    assert array_keys('a:1:{s:7:"pa_size";a:1:{s:4:"na') is None
    assert array_keys("") is None
    assert array_keys(None) is None
    assert array_keys('a:1:{s:1:"x";i:1;}trailing') is None


def test_values_in_order_skip_nested_arrays():
    assert array_values('a:3:{i:0;s:5:"fname";i:1;s:5:"lname";i:2;s:10:"order_date";}') == ["fname", "lname", "order_date"]
    assert array_values('a:2:{i:0;s:1:"a";i:1;a:0:{}}') == ["a"]
    assert array_values('a:2:{i:0;i:7;i:1;b:1;}') == ["7", "1"]


def test_deep_nesting_does_not_parse():
    assert array_keys("a:1:{i:0;" * 5000 + "}" * 5000) is None


def test_joined_fields_may_begin_like_an_array(spark):
    stored = ["a:Text%s%b:Text", 'a:1:{i:0;s:1:"x";}', "a:1:{", "", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(stored)], "i int, stored string")
    assert [r[1] for r in df.select("i", registry_fields(df.stored)).orderBy("i").collect()] == [["a", "b"], ["x"], [], [], []]
