from txmine.sources.text import parse_basket_lines, parse_rating_lines, rejected_rating_lines


def test_basket_lines(spark):
    lines = spark.createDataFrame(
        [(1, "b a  a "), (2, ""), (3, "x\ty z"), (4, "   ")], "line_no long, line string"
    )
    got = {r["line_no"]: (list(r["items"]), r["n_tokens"]) for r in parse_basket_lines(lines).collect()}
    assert got == {1: (["a", "b"], 3), 2: ([], 0), 3: (["x\ty", "z"], 2), 4: ([], 0)}


def test_rating_lines_and_rejects_partition_the_file(spark):
    # made-up lines covering each rejection rule
    raw = [
        "user,item,rating", "1,2,3.5", "1, 2,3.5", "1,2", "1,2,3,4", "1,x,3", "1;2;3",
        "2147483648,1,1.0", "-3,4,-1.5", "", "7,8,9",
        "1,2,3.5\r", "1,2,3.5\n", "1" * 40 + ",2,3.5",
    ]
    lines = spark.createDataFrame(list(enumerate(raw, start=1)), "line_no long, line string")
    good = {r["line_no"]: (r["user"], r["item"], r["rating"]) for r in parse_rating_lines(lines).collect()}
    bad = {r["line_no"] for r in rejected_rating_lines(lines).collect()}
    assert good == {2: (1, 2, 3.5), 9: (-3, 4, -1.5), 11: (7, 8, 9.0)}
    assert bad == set(range(1, 15)) - set(good)
