"""A small edge-case dataset. All of it, including the malformed text, is synthetic test data."""

import random
from datetime import date, datetime, timedelta
from urllib.parse import quote

import pyarrow.parquet as pq

from advertmill import schemas
from advertmill.sources.files import input_path
from tests.support import (
    NOON,
    create_arrow_table,
    make_detail_page,
    make_response,
    make_results_page,
    make_state_script,
)

DICTIONARY_ENTRIES = [
    ("Skill", "gridwise", "Gridwise"),
    ("Skill", "gridsheet", "Gridwise"),
    ("Skill", "indexa", "Indexa"),
    ("Skill", "indexarium", "Indexarium"),
    ("Skill", "lumen_bi", "Lumen BI"),
    ("Skill", "ørsund", "Ørsund"),
    ("Skill", "cinder", "Cinder"),
    ("Programming", "cinder", "AdderCinder"),
    ("Programming", "adder", "Adder"),
    ("Programming", "tql", "TQL"),
    ("Programming", "k", "K"),
    ("Programming", "k++", "K++"),
    ("Programming", "px/tql", 'PX/"TQL"'),
    ("Programming", "moka", "Moka"),
    ("Programming", "mokascript", "MokaScript"),
    ("Qualification", "degree", "Higher Degree"),
    ("Qualification", "bachelor", "Higher Degree"),
    ("Qualification", "diploma", "Certificate"),
    ("Qualification", "licence", "Licence"),
]

SALARY_TEXTS = [
    *(
        None,
        "",
        " ",
        "Unknown",
        "unknown",
        "-",
        "---",
        "$",
        "Competitive package",
        "面議",
    ),
    *("Base 55k", "$120 p.a.", "$\u0663\u0660\u0660"),
    *(
        "$120,000 - $140,000",
        "$100k to $120k + super",
        "$130\u00a0000",
        "1 2 3 4 5",
        "$ 95000",
    ),
    *(
        "$80 - $100 per hour",
        "$45.50 p/h",
        "$900 p.d.",
        "$3,000 per fortnight",
        "$1,500 per week",
    ),
    *(
        "$400",
        "$399",
        "$4000",
        "$50,000",
        "$500,000",
        "$49,999",
        "$500,001",
        "$600,000",
        "$54,500",
    ),
    *(
        "$120 - $140k",
        "$130k - 150",
        "$120,000k",
        "$1,000,000",
        "$900 - $1,000,000",
        "$20 - 20",
    ),
    *(
        "$90k - $100k - $110k",
        "$20 - $21 - $41 - $42",
        "$100 - $200 - $400",
        "Up to $150k",
    ),
    *("$140,000 - $120,000", "$92.5k", "$1.25k - $1.125k", "$1.2345k"),
    *(
        "$2,000,000 - 30",
        "$" + "9" * 25,
        "$350k",
        "$310k TO $330k",
        "$70k\n-\n$80k",
        "$0 - $0",
    ),
]
DESCRIPTIONS = [
    *(
        None,
        "",
        " \n",
        "Adder, TQL and Gridwise.",
        "Adder/TQL",
        "K++ / K# developer",
        "ké k\u0301",
    ),
    *("MOKASCRIPT\u00a0indexarium\tØRSUND", "Cinder cinder CINDER lumen_bi"),
    *("Bachelor's or diploma", "degree; licence"),
    *("grid\u200bsheet 🚀moka🚀 indexa\r\nlicence", "x " * 5000 + "gridwise"),
]
POSTED_TIME_TEXTS = [
    *(
        None,
        "",
        "Unknown",
        "30h ago",
        "5m ago",
        "12d ago",
        "3 D AGO",
        "Posted 2d ago",
        "30+d ago",
    ),
    *(
        "30d+ ago",
        "2 days ago",
        "1mo ago",
        "99999999999d ago",
        "800000d ago",
        "1 Feb 2024",
    ),
    *(
        "01 FEB 2024",
        "30 Feb 2024",
        "1 March 2024",
        " 1 Feb 2024",
        "1 Feb 2024\n",
        "1 Feb 0000",
    ),
]
TITLES = [
    *(
        None,
        "",
        "Data Engineer",
        "Data Engineer",
        "Data Engineer ",
        "DATA ENGINEER",
        "Data Head",
    ),
    *(
        "🚀 Principal Data Engineer, Customer Insight",
        "🚀 Principal Data Engineer, Customer Care",
    ),
]
SEARCH_TERMS = [
    "data-engineer",
    "Data Engineer",
    "data-engineer",
    "KPI-Officer",
    "économe/bi",
    "",
    "007",
]
SEARCH_LOCATIONS = [
    "Port Averly",
    "port-averly",
    "Saint Ébrine",
    "a=b%20*? ",
    "x" * 300,
]
FREE_TEXTS = [
    None,
    "",
    " padded ",
    'say "hi"',
    "back\\slash\\",
    "a,b;c",
    "two\r\nlines\n",
    "#é\r",
]


def _generate_advert_fields(rng: random.Random, row_index: int) -> dict:
    return {
        "advertiser_name": rng.choice([None, "", "Agency", "Agency", "agency"]),
        "job_title": rng.choice(TITLES),
        "job_salary": SALARY_TEXTS[row_index % len(SALARY_TEXTS)],
        "job_work_type": rng.choice(
            [None, "", "Full Time", "Full time", "Full Time, Casual"]
        ),
        "job_location": rng.choice(
            [None, "Port Averly Central", "Port Averly Central", "All"]
        ),
        "job_classification": rng.choice(
            [None, "Software & Networks", "Software & Networks"]
        ),
        "job_area": rng.choice(FREE_TEXTS),
    }


def _generate_stored_tables(rng: random.Random) -> dict[str, list]:
    def generate_timestamp() -> datetime:
        return datetime(2024, 4, 30, 23, 59, 59, 999_999) + timedelta(
            days=rng.choice([0, 1, 6])
        )

    posted_dates = [None, date(2024, 1, 31), date(2024, 2, 1), date(2024, 4, 30)]
    return {
        "jobs": [
            {
                **_generate_advert_fields(rng, job_id),
                "job_id": job_id,
                "job_posted_time": rng.choice(posted_dates),
                "search_keywords": rng.choice([None, *SEARCH_TERMS]),
                "search_location": rng.choice([None, *SEARCH_LOCATIONS]),
                "search_date": generate_timestamp().date(),
            }
            for job_id in range(400)
        ],
        "jobs_descriptions": [
            (job_id, rng.choice(DESCRIPTIONS)) for job_id in range(10, 410)
        ],
        "raw_adverts": [
            {
                **_generate_advert_fields(rng, seq),
                "seq": 3 * seq,
                "job_id": rng.choice([None, 1001, *range(2000, 2040)]),
                "job_posted_time": POSTED_TIME_TEXTS[seq % len(POSTED_TIME_TEXTS)],
                "job_description": rng.choice(DESCRIPTIONS),
                "search_keywords": SEARCH_TERMS[seq % len(SEARCH_TERMS)],
                "search_location": SEARCH_LOCATIONS[
                    seq % len(SEARCH_TERMS) % len(SEARCH_LOCATIONS)
                ],
                "search_date": generate_timestamp(),
            }
            for seq in range(150)
        ],
        "jobs_indexes": [(1, NOON), (1000, NOON), (2000, NOON)],
        "jobs_trends": [
            (
                keywords,
                "Tollmere",
                NOON.date() - timedelta(days=days_ago),
                rng.choice([None, 0, 7, 90]),
            )
            for keywords in (None, "a", "A")
            for days_ago in (0, 1, 2, 6, 7, 8, 30)
        ],
        "trend_counts": [
            (key, "stored", "Tollmere", 5, NOON.date()) for key in ("x", "y")
        ],
    }


def _build_api_responses() -> list[dict]:
    search_params = {
        "search_keywords": "Data Engineer",
        "search_location": "Saint Ébrine",
    }
    items = [
        {
            "id": 1,
            "salary": "$90k",
            "roleId": "Data-Engineer",
            "listingDate": "2024-02-30T00:00Z",
        },
        {
            "id": "1",
            "salary": None,
            "advertiser": "plain text",
            "listingDate": "2024-02-29",
        },
        {"id": "0900", "title": 7, "teaser": True, "jobLocation": {"countryCode": ""}},
        *(
            {"id": invalid_id}
            for invalid_id in (None, "", "ad-slot", -5, "1" * 19, "12\n", " 12", 1.5)
        ),
        *(None, "text", 3, [], {}, '{"id":9}', '\n {"id":9}'),
    ]
    pagination = {"totalPages": 3, "totalCount": "61", "solMetadata": {"pageNumber": 1}}
    related = [
        {"keywords": "a", "totalJobs": 1},
        {"keywords": "a", "totalJobs": "2"},
        "text",
        None,
    ]
    related += [
        {"totalJobs": 4.5},
        {"keywords": ["a"]},
        {"keywords": "B", "totalJobs": 2**40},
    ]
    related += ["{oops", '{"keywords":"in a string"}']
    edges = [
        {"node": {"text": {"full": "Fine.\n"}, "rating": 5}},
        {"node": {"rating": "5"}},
        None,
    ]
    campaigns = [
        {"id": 1, "disciplines": [], "employer": {"office": None}, "remote": True},
        None,
    ]
    campaigns += [
        {"title": "Été", "disciplines": ["b", "a"], "dates": {"opens": "soon"}, "x": 1}
    ]
    campaigns += [{"id": 1.5, "remote": 7}, {"id": "2"}]
    variables = quote(
        '{"a":[1.50,{"b":"K++ é"},[]],"c":null,"d":true,"e":1E3,"f":{}}', safe="+"
    )
    malformed_bodies = (
        None,
        "",
        "<html>",
        '{"data":[{"id":2}',
        '{"data":[{"id":2}]} x',
        "{'data':[]}",
        "7",
    )
    return [
        make_response(1, "search_api", {"data": items, **pagination}, **search_params),
        make_response(
            2,
            "search_api",
            {"data": [], "totalPages": 2, "solMetadata": None},
            **search_params,
        ),
        make_response(
            3,
            "search_api",
            {"data": items[:1], **pagination},
            status=500,
            **search_params,
        ),
        make_response(
            4,
            "search_api",
            {"data": {"id": 3}, "solMetadata": {"pageNumber": 9}},
            **search_params,
        ),
        make_response(5, "search_api", [{"data": items[:1]}]),
        make_response(6, "search_api", ' {"data": [{"id": 1, "salary": "$90k"}]}\n'),
        make_response(
            7, "search_api", {"data": [{"id": 1}]}, fetched_at=NOON - timedelta(days=2)
        ),
        make_response(
            8, "related_api", {"relatedSearches": related}, search_location="Tollmere"
        ),
        make_response(
            9, "related_api", {"relatedSearches": related[-3:]}, search_keywords="b"
        ),
        make_response(
            10, "related_api", {"relatedSearches": related[:1]}, search_keywords="É"
        ),
        make_response(11, "related_api", {"relatedSearches": related}, status=None),
        make_response(
            12,
            "reviews_api",
            [{"data": {"business": {"reviews": {"edges": edges}}}}, {}],
        ),
        make_response(
            13, "reviews_api", {"data": {"business": {"reviews": {"edges": edges}}}}
        ),
        make_response(
            14, "campaigns_api", [{"campaigns": campaigns}, {"campaigns": campaigns}]
        ),
        make_response(15, "campaigns_api", []),
        make_response(
            16, "other", "text", url=f"https://a.example/?x=1&variables={variables}#top"
        ),
        make_response(
            17,
            "other",
            None,
            url="https://a.example/?variables=%zz&extensions={%22a%22:1}",
        ),
        make_response(
            18,
            "other",
            "",
            url='https://a.example/?variables={"a":"%FF"}&extensions=[1]',
        ),
        make_response(
            19, "other", "", url='/?myvariables={"a":1}&variables=&variables={"a":1}'
        ),
        *(
            make_response(20 + i, "search_api", body, **search_params)
            for i, body in enumerate(malformed_bodies)
        ),
    ]


def _build_page_responses() -> list[dict]:
    malformed_results_html = """<!-- <span data-automation="totalJobsCount">9</span> -->
        <SPAN DATA-AUTOMATION='totalJobsCount'> 1,<b>234</b>&nbsp;</SPAN>
        <a data-automation=jobTitle href="https://other.example/job/77?x=/job/78">Side</a>
        <div data-automation="searchResults"><section></p>
          <article data-automation="premiumJob"><a data-automation="jobTitle" href="/job/5">P</a>
          </article>
          <article data-automation="normalJob"><a title="a > b" data-automation="jobTitle"
            href="/job/1002?a=1&amp;b=2">R&amp;D <i>lead</a>
            <span data-automation="jobLocation"></span></article>
          <article data-automation="normalJob"><a data-automation="jobTitle">No link</a></article>
          <article data-automation="normalJob"><a data-automation="jobTitle" href="/job/12x">Cut
        </section><span data-automation="jobCompany">Outside</span></div>
        <div data-automation="searchResults"><p data-automation="normalJob">Second list</p></div>"""
    malformed_results_html += make_state_script(
        APP_REDUX_DATA={"results": {"jobIds": ["slot", None, 1002, "1002", {"id": 1}]}},
        SK_DL={"jobsCount": None, "searchTotalCount": "1"},
    )
    attributes = {
        "jobTitle": "undefined role",
        "jobArea": None,
        "jobPostedTime": "3d ago",
    }
    ignored_scripts = '<script>window.SK_DL = {"jobId": 9};</script>'
    ignored_scripts += f"<!-- {make_state_script(SK_DL={'jobId': 9})} -->"
    malformed_last_state = make_state_script(SK_DL={"jobId": 1004}).replace(
        "\n<", '\nSK_DL = {"jobId":;\n<'
    )
    return [
        make_results_page(
            100, [1000, 1001, 1002, 1003, 1004, 1001], search_keywords="data-engineer"
        ),
        make_results_page(
            101, [1003, 1005], 0, search_keywords="stored", search_location="Tollmere"
        ),
        make_results_page(
            102, [2, 3], "many", fetched_at=NOON.replace(microsecond=999_999)
        ),
        make_results_page(103, [1006], status=404),
        make_response(
            104,
            "search_page",
            malformed_results_html,
            search_keywords="",
            search_location="",
        ),
        make_response(105, "search_page", None),
        make_detail_page(
            110, 1001, "Adder/TQL and a <b>Bachelor</b>'s.", {"jobSalary": "$90k"}
        ),
        make_detail_page(111, 1002, "<p>Diploma<p>K++<style>p{}</style>", attributes),
        make_detail_page(112, 1002, "A later page."),
        make_detail_page(113, 1003, "Licence", status=503),
        make_detail_page(114, 1005, ""),
        make_detail_page(115, 2, "First."),
        make_detail_page(116, 2, "Last: Gridwise,\r\nlicence.", status=203),
        make_detail_page(117, 10, "Already described."),
        make_detail_page(118, 900, "Moka"),
        make_detail_page(119, "expired"),
        make_response(
            120, "job_page", ignored_scripts, url="https://jobs.example/job/3"
        ),
        make_response(
            121, "job_page", malformed_last_state, url="https://jobs.example/job/1004"
        ),
        make_response(122, "job_page", None, url="https://jobs.example/job/4"),
    ]


def _build_export_files() -> list[tuple]:
    trends_csv = (
        'keywords,location,searchDate,totalJobs\r\n a ,"b,""c""",2024-01-27 00:00:00,7\r\n\r\n'
        '"two\r\nlines",back\\,2024-02-30,-1\n#tag,"",2024-1-2, 7\n,,,\nshort,row\n'
        'a,b,c,d,e\n \nsix" pipe,"x\\",2024-01-01,"8"\r\nsame,x,2024-01-01,1\nsame,x,2024-01-01,1'
    )
    carriage_return_csv = 'keywords,location,searchDate,totalJobs\na,b,,"12\r"\na,b,,"12\r"\r\na,b,,13\r\n'
    cards_csv = (
        "Search Term,Job ID,Job Title,Company,Location,Job Classification,Job Description,"
        "Work Type,Scrape Date\n"
        'KPI-Officer,12,"Lead\r\n""K""", Co ,,X,"Adder, TQL",,03/04/2024 10:00:00\n'
        ",1x,T\\,C,L,X,,Casual,31/04/2024 10:00:00\na,1,T,C,L,X,k,W,3/4/2024 10:00:00\n"
        "a,1,T,C,L,X,k,W,03/04/2024 24:00:00\na,1,T,C,L,X,k,W\n"
        "a,77,,B,L,X,k,W,01/01/2024 10:00:00\na,77,Z,,L,X,k,W,01/01/2024 09:00:00\n"
        "a,77,A,A,L,X,k,W,\n"
    )
    return [
        ("trends/2024-01/a b.csv", trends_csv),
        ("trends/2024-01/old.csv.bak", trends_csv),
        ("trends/header_only.csv", "keywords,location,searchDate,totalJobs\n"),
        ("trends/empty.csv", ""),
        *(
            (f"trends/{name}.csv", carriage_return_csv)
            for name in ("_old", "_2023/x", ".a", "1:2", "%5F+*")
        ),
        ("cards/2024-04/a.csv", cards_csv),
    ]


def write_tables(data_dir, tables: dict[str, list]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), input_path(data_dir, name)
        )
    return str(data_dir)


def write_edge_case_tables(data_dir) -> str:
    """Write the edge-case dataset, duplicating every third response."""
    rng = random.Random(7)
    responses = _build_api_responses() + _build_page_responses()
    responses += responses[::3]
    rng.shuffle(responses)
    web_pages = [
        None,
        "",
        "<TITLE>A &amp; B</TITLE><h1></h1><div class='ad x'>no</div><DIV CLASS=ad>yes<br>too</DIV>",
        '<main><article>1 < 2<script>"</article>"</script></b><!-- x --><p>on</main>off<footer>cut',
    ]
    tables = {
        **_generate_stored_tables(rng),
        "responses": responses,
        "csv_files": _build_export_files(),
        "dictionaries": DICTIONARY_ENTRIES,
        "search_titles": [
            *((family, "Data Engineer") for family in "AAB"),
            ("B", "A/B "),
        ],
        "search_places": [("Saint Ébrine",), ("Tollmere",)],
        "pages": [(page_id, None, html) for page_id, html in enumerate(web_pages)],
    }
    return write_tables(data_dir, tables)
