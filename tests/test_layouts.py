"""Result blocks in layouts of their own, and the usual one."""

import pytest

from racetables.operators import extract
from racetables.operators.layouts import read_blocks

from racetables import catalog

from .conftest import data_dir

FIELDS = ["block", "row_no", "position_number", "full_name", "team", "qualification", "bib_number", "birth_year", "finish_position", "result_time", "time_gap"]

# Made up for the test.
BLOCKS = {
    "reordered": [
        "Городской кросс",
        "  Место  Фамилия, имя    Коллектив   Прим.  Результат  ГР",
        "  = 1    Иванов Иван     Клуб  №  7  лично  00:41:10   1990",
        "",
        "         Петров Пётр                        00:42:00",
        "  3      Орлов Денис     Компас             сошел      1999",
        "  2      Ли              1 2 3              00:42:05   1988  ",
    ],
    "names only": ["Фамилия, имя", "Белова Анна", "   "],
    "usual": [
        "№п/п Фамилия, имя         Коллектив          Квал Номер ГР   Результат Отставание Место",
        "   1 Белова Анна          Школа 18            IIю   201 2012 00:18:02   +00:00   1",
        "   2 Орлов Денис          Компас              II    104 1999 сошел",
        "   3 Сидоров Олег         Лицей                     300 2007 00:30:00   +11:58   =2",
    ],
    "no lines": [],
    "null": None,
}
ROWS = {
    ("reordered", 1, None, "Иванов Иван", "Клуб  №  7", None, None, 1990, 1, "00:41:10", None),
    ("reordered", 2, None, "Петров Пётр", "", None, None, None, None, "00:42:00", None),
    ("reordered", 3, None, "Ли", "1 2 3", None, None, 1988, 2, "00:42:05", None),
    ("names only", 1, None, "Белова Анна", None, None, None, None, None, None, None),
    ("usual", 1, 1, "Белова Анна", "Школа 18", "IIю", 201, 2012, 1, "00:18:02", "+00:00"),
    ("usual", 2, 3, "Сидоров Олег", "Лицей", None, 300, 2007, 2, "00:30:00", "+11:58"),
}


def test_columns_are_found_by_their_titles(spark):
    found = read_blocks(spark.createDataFrame(list(BLOCKS.items()), "block string, lines array<string>")).select(*FIELDS).collect()
    assert len(found) == len(ROWS) and {tuple(r) for r in found} == ROWS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_usual_blocks_read_as_before(spark, scale):
    columns = ["page_name", "heading_no", "group_name", *FIELDS[2:]]
    usual = catalog.parse_result_lines(spark, data_dir(scale)).select(*columns)
    found = read_blocks(extract.blocks_of(catalog._readable(spark, data_dir(scale)))).select(*columns)
    assert not usual.isEmpty() and found.exceptAll(usual).isEmpty() and usual.exceptAll(found).isEmpty()
