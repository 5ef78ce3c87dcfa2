"""Row-by-row reference implementations of queries whose HTML, CSV or JSON parsing rules out SQL."""

import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from urllib.parse import unquote, urlsplit

from advertmill import schemas
from advertmill.queries.sql import load_sql_statements
from tests.html_tree import parse_html
from tests.support import create_arrow_table, connect_duckdb, read_input_rows

DICTIONARY_NAMES = ("Skill", "Programming", "Qualification")


def number(text) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", str(text)) else None


def extract_job_id(link: str | None) -> int | None:
    return number((link or "").partition("/job/")[2].partition("?")[0])


def format_search_term(term: str | None) -> str:
    return "Unknown" if term is None else term.replace("-", " ").capitalize()


def get_first_row_per_key(key: str, rows: list[dict]) -> dict:
    return {row[key]: row for row in reversed(rows) if row[key] is not None}


def leaves(value, path=()):
    if not isinstance(value, dict | list):
        yield path, value
        return
    for key, child in value.items() if isinstance(value, dict) else enumerate(value):
        yield from leaves(child, (*path, key))


def try_parse(parse_fn, *args, **kwargs):
    try:
        return parse_fn(*args, **kwargs)
    except (ValueError, TypeError):
        return None


class ReferenceQueries:
    """Expected query results: one public method per query, producing dicts in column order."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir
        self._landed = sorted(
            get_first_row_per_key("seq", self._rows("responses")).items()
        )
        self._entries = self._rows("dictionaries")
        self._seen = {row["job_id"] for row in self._rows("jobs_indexes")}

    def _rows(self, table: str) -> list[dict]:
        return read_input_rows(self._data_dir, table)

    def _sql(self, query_name: str, **table_overrides: list[dict]) -> list[dict]:
        with connect_duckdb(self._data_dir) as connection:
            for table, rows in table_overrides.items():
                connection.execute(f"DROP VIEW {table}")
                connection.register(
                    table, create_arrow_table(schemas.INPUT_TABLES[table], rows)
                )
            result = connection.execute(
                f"SELECT * FROM ({load_sql_statements()[query_name]}) ORDER BY 1, 2"
            )
            columns = [column[0] for column in result.description]
            return [dict(zip(columns, row)) for row in result.fetchall()]

    def _pages(self, kind: str, any_status: bool = False):
        for _, row in self._landed:
            if row["kind"] == kind and (any_status or row["status"] == 200):
                yield row, parse_html(row["body"])

    def _matches(
        self, words: list[str], dictionary: str, output_field: str
    ) -> list[str]:
        entries = (
            entry for entry in self._entries if entry["dictionary"] == dictionary
        )
        return sorted(
            {entry[output_field] for entry in entries if entry["token"] in words}
        )

    def _records(self, path_prefix: str, num_columns: int):
        for file in self._rows("csv_files"):
            if file["file_path"].startswith(path_prefix) and file["file_path"].endswith(
                ".csv"
            ):
                records = filter(
                    None, csv.reader(io.StringIO(file["file_text"], newline=""))
                )
                for record in list(records)[1:]:
                    if len(record) == num_columns:
                        yield file["file_path"], [value or None for value in record]

    def extract_elements(self):
        for row in self._rows("pages"):
            page = parse_html(row["html"])
            yield {
                "page_id": row["page_id"],
                "page_title": page.text_of(tag="title"),
                "heading": page.text_of(tag="h1"),
                "article_text": page.text_of(tag="article"),
                "ad_text": page.text_of("ad", "div", attribute="class"),
                "footer_text": page.text_of(tag="footer"),
            }

    def extract_job_cards(self):
        for row, page in self._pages("search_page"):
            results = page.find("searchResults")
            for pos, card in enumerate(
                results.find_all("normalJob") if results else [], start=1
            ):
                title = card.find("jobTitle")
                link = title.attributes.get("href") if title else None
                yield {
                    "seq": row["seq"],
                    "pos": pos,
                    "job_id": extract_job_id(link),
                    "job_title": card.text_of("jobTitle"),
                    "job_link": link,
                    "company": card.text_of("jobCompany"),
                    "job_location": card.text_of("jobLocation"),
                    "job_classification": card.text_of("jobClassification"),
                }

    def extract_job_links(self):
        for row, page in self._pages("search_page"):
            links = [
                a for a in page.find_all("jobTitle", "a") if "href" in a.attributes
            ]
            for pos, link in enumerate(links, start=1):
                href = link.attributes["href"]
                yield {
                    "seq": row["seq"],
                    "pos": pos,
                    "link_text": link.text,
                    "job_url": (
                        f"https://jobs.example{href}" if href.startswith("/") else href
                    ),
                    "job_id": extract_job_id(href),
                }

    def extract_job_details(self):
        for row, page in self._pages("job_page"):
            yield {
                "seq": row["seq"],
                "job_id": extract_job_id(row["url"]),
                "job_description": re.sub(
                    r"\W+", " ", page.text_of("jobAdDetails")
                ).lower(),
                "work_type": page.text_of("job-detail-work-type"),
            }

    def extract_raw_descriptions(self):
        for row, page in self._pages("job_page", any_status=True):
            element = page.find("jobAdDetails", "div")
            job_id = extract_job_id(row["url"])
            if element and job_id is not None:
                yield {
                    "seq": row["seq"],
                    "job_id": job_id,
                    "job_description": element.text,
                }

    def extract_result_counts(self):
        for row, page in self._pages("search_page"):
            count = number(
                page.text_of("totalJobsCount", "span").replace(",", "").strip()
            )
            if count is not None:
                search_fields = {
                    name: row[name]
                    for name in ("seq", "search_keywords", "search_location")
                }
                yield {
                    **search_fields,
                    "scrape_date": row["fetched_at"].date(),
                    "jobs_count": count,
                }

    def extract_job_records(self):
        details = get_first_row_per_key("seq", list(self.extract_job_details()))
        responses = dict(self._landed)
        for state_row in self._sql("extract_embedded_state"):
            state, row = (
                json.loads(state_row["state_json"]),
                responses[state_row["seq"]],
            )
            job_id = number(state.get("jobId"))
            if (state_row["kind"], state_row["marker"]) == (
                "job_page",
                "SK_DL",
            ) and job_id is not None:
                record = {
                    name: state.get(
                        re.sub("_(.)", lambda m: m[1].upper(), name), "Unknown"
                    )
                    for name in schemas.RAW_ADVERTS.names
                }
                yield record | {
                    **{
                        name: row[name]
                        for name in ("seq", "search_keywords", "search_location")
                    },
                    "job_id": job_id,
                    "search_date": row["fetched_at"],
                    "job_work_type": details[row["seq"]]["work_type"],
                    "job_description": details[row["seq"]]["job_description"],
                }

    def attach_details(self):
        details_by_id = get_first_row_per_key(
            "job_id", list(self.extract_job_details())
        )
        for card in self.extract_job_cards():
            details = details_by_id.get(card["job_id"], defaultdict(lambda: "Unknown"))
            yield card | {
                name: details[name] for name in ("job_description", "work_type")
            }

    def tag_job_cards(self):
        passthrough_cols = (
            "seq pos job_title company job_location job_classification job_link".split()
        )
        for card in self.attach_details():
            text = card["job_description"]
            tokens = [
                " ".join(self._matches(text.split(" "), name, "token"))
                for name in DICTIONARY_NAMES
            ]
            tag_cols = ("skills", "programming_languages", "qualifications")
            tags = dict(zip(tag_cols, [text] * 3 if text == "Unknown" else tokens))
            yield {name: card[name] for name in passthrough_cols} | tags

    def degree_class_counts(self):
        class_counts = Counter()
        for card in self.tag_job_cards():
            labels = self._matches(
                card["qualifications"].split(), "Qualification", "label"
            )
            ranked_labels = [
                label for label in ("Higher Degree", "Certificate") if label in labels
            ]
            if card["qualifications"]:
                class_counts[(*ranked_labels, "Other")[0], "Yes"] += 1
            else:
                class_counts["No Degree Required", "No"] += 1
        for (degree_class, required), count in class_counts.items():
            yield {
                "degree_class": degree_class,
                "requires_degree": required,
                "cards": count,
                "requirement_cards": sum(
                    n for key, n in class_counts.items() if key[1] == required
                ),
            }

    def degree_requirement_counts(self):
        counts = Counter(
            "Yes" if card["qualifications"] else "No" for card in self.tag_job_cards()
        )
        return [
            {"requires_degree": required, "cards": count}
            for required, count in counts.items()
        ]

    def profile_payload_fields(self):
        values_by_field = defaultdict(list)
        body_counts = Counter()
        for seq, row in self._landed:
            document = try_parse(json.loads, row["body"])
            is_api_success = row["kind"].endswith("_api") and row["status"] == 200
            if is_api_success and isinstance(document, dict | list):
                body_counts[row["kind"]] += 1
                for path, value in leaves(document):
                    field_path = ".".join(
                        segment for segment in path if isinstance(segment, str)
                    )
                    values_by_field[row["kind"], field_path].append((seq, value))
        for (kind, path), occurrences in values_by_field.items():
            yield {
                "kind": kind,
                "field_path": path,
                "leaves": len(occurrences),
                "null_leaves": sum(value is None for _, value in occurrences),
                "bodies": len({seq for seq, _ in occurrences}),
                "kind_bodies": body_counts[kind],
            }

    def decode_url_parameters(self):
        for seq, row in self._landed:
            query_params = [
                pair.partition("=") for pair in urlsplit(row["url"]).query.split("&")
            ]
            for name in ("variables", "extensions"):
                encoded = next(
                    (value for key, _, value in query_params if key == name), ""
                )
                decoded = try_parse(unquote, encoded, errors="strict")
                document = try_parse(
                    json.loads, decoded, parse_int=str, parse_float=str
                )
                for path, value in (
                    leaves(document) if isinstance(document, dict) else []
                ):
                    yield {
                        "seq": seq,
                        "parameter_name": name,
                        "leaf_path": ".".join(map(str, path)),
                        "leaf_value": (
                            str(value).lower() if isinstance(value, bool) else value
                        ),
                    }

    def backfill_from_csv(self):
        for path, (keywords, location, date_str, total) in self._records("trends/", 4):
            yield {
                "keywords": keywords,
                "search_location": location,
                "search_date": try_parse(date.fromisoformat, (date_str or "")[:10]),
                "total_jobs": number(total),
                "file_path": path,
            }

    def process_card_files(self):
        for _, values in self._records("cards/", 9):
            card = dict(zip(schemas.CARDS.names, values))
            words = (
                re.sub(r"[^\w\s]", "", card.pop("job_description") or "")
                .lower()
                .split()
            )
            raw_timestamp = card.pop("scraped_at") or ""
            scraped_at = try_parse(
                datetime.strptime, raw_timestamp, "%d/%m/%Y %H:%M:%S"
            )
            yield {
                "job_id": number(card.pop("job_id")),
                "search_term": format_search_term(card.pop("search_term")),
                **card,
                "scrape_date": (
                    scraped_at.date()
                    if scraped_at and len(raw_timestamp) == 19
                    else None
                ),
                **{
                    name.lower(): ":".join(self._matches(words, name, "label"))
                    for name in DICTIONARY_NAMES
                },
            }

    def process_advert_files(self):
        adverts = self._rows("raw_adverts")
        exported_rows = [
            {name: None if row[name] == "" else row[name] for name in row}
            | {"job_id": index}
            for index, row in enumerate(adverts)
        ]
        for row in self._sql("process_page_adverts", raw_adverts=exported_rows):
            yield row | {"job_id": adverts[row["job_id"]]["job_id"]}

    def load_saved_responses(self):
        adverts_by_seq = defaultdict(list)
        for row in [*self._sql("flatten_search_results"), *self.extract_job_links()]:
            title = row.get("link_text", row.get("job_title"))
            adverts_by_seq[row["seq"]] += [
                {"pos": row["pos"], "job_id": row["job_id"], "job_title": title}
            ]
        for seq, row in self._landed:
            suffix = {"search_api": "json", "search_page": "html"}.get(row["kind"])
            if suffix and row["status"] == 200 and row["body"] is not None:
                size = len(row["body"].encode())
                for advert in adverts_by_seq[seq] or [
                    {"pos": 0, "job_id": None, "job_title": None}
                ]:
                    yield {"file_name": f"{seq}.{suffix}", **advert, "file_bytes": size}

    def consolidate_advert_history(self):
        detail_cols = (
            "job_title",
            "advertiser_name",
            "job_classification",
            "job_salary",
        )
        cards = [
            card | {"advertiser_name": card["company"], "job_salary": None}
            for card in self.process_card_files()
        ]
        cards.sort(
            key=lambda card: [(card[name] is None, card[name]) for name in detail_cols]
        )
        pages = sorted(self._rows("raw_adverts"), key=lambda row: -row["seq"])
        ranked_sightings = [
            ("api", row["search_date"], row) for row in self._rows("jobs")
        ]
        ranked_sightings += [("page", row["search_date"].date(), row) for row in pages]
        ranked_sightings += [("card", row["scrape_date"], row) for row in cards]
        sightings_by_id = defaultdict(list)
        for sighting in ranked_sightings:
            sightings_by_id[sighting[2]["job_id"]].append(sighting)
        sightings_by_id.pop(None, None)
        for job_id, sightings in sightings_by_id.items():
            source, last_seen, latest_row = max(
                sightings, key=lambda sighting: sighting[1] or date.min
            )
            yield {
                "job_id": job_id,
                **{name: latest_row[name] for name in detail_cols},
                "latest_source": source,
                "sources": ":".join(sorted({source for source, _, _ in sightings})),
                "sightings": len(sightings),
                "first_seen": min(
                    (day for _, day, _ in sightings if day), default=None
                ),
                "last_seen": last_seen,
            }

    def ingest_job_cards(self):
        responses = dict(self._landed)
        for job_id, card in get_first_row_per_key(
            "job_id", list(self.attach_details())
        ).items():
            if job_id not in self._seen:
                yield {
                    "job_id": job_id,
                    "search_term": format_search_term(
                        responses[card["seq"]]["search_keywords"]
                    ),
                    **{name: card[name] for name in schemas.CARDS.names[2:-1]},
                    "scraped_at": responses[card["seq"]]["fetched_at"].replace(
                        microsecond=0
                    ),
                }

    def ingest_result_counts(self):
        key_cols = ("search_keywords", "search_location", "scrape_date")
        seen_keys = {
            tuple(row[name] for name in key_cols) for row in self._rows("trend_counts")
        }
        for record in self.extract_result_counts():
            if (key := tuple(record[name] for name in key_cols)) not in seen_keys:
                seen_keys.add(key)
                key_fields = {
                    name: str(record[name])
                    for name in key_cols
                    if record[name] is not None
                }
                key_json = json.dumps(
                    key_fields, ensure_ascii=False, separators=(",", ":")
                )
                del record["seq"]
                yield record | {
                    "trend_key": hashlib.sha256(key_json.encode()).hexdigest()
                }

    def ingest_html_jobs(self):
        hits = get_first_row_per_key("job_id", self._sql("extract_search_ids"))
        existing_ids = {row["job_id"] for row in self._rows("raw_adverts")}
        for job_id, record in get_first_row_per_key(
            "job_id", list(self.extract_job_records())
        ).items():
            if job_id in hits and job_id not in self._seen:
                hit = hits[job_id]
                search_fields = {
                    name: hit[name] for name in ("search_keywords", "search_location")
                }
                del record["seq"]
                yield record | search_fields | {"added": job_id not in existing_ids}

    def catch_up_descriptions(self, jobs=None):
        existing_rows = self._rows("jobs_descriptions")
        pending_ids = {row["job_id"] for row in jobs or self._rows("jobs")}
        pending_ids -= {row["job_id"] for row in existing_rows}
        latest_by_id = {
            row["job_id"]: row["job_description"]
            for row in self.extract_raw_descriptions()
        }
        yield from (row | {"added": False} for row in existing_rows)
        for job_id in pending_ids & latest_by_id.keys():
            yield {
                "job_id": job_id,
                "job_description": latest_by_id[job_id],
                "added": True,
            }

    def refresh_from_api(self):
        jobs = self._sql("ingest_api_jobs")
        descriptions = list(self.catch_up_descriptions(jobs))
        return self._sql("process_full", jobs=jobs, jobs_descriptions=descriptions)

    def refresh_from_pages(self):
        added_by_id = {
            row["job_id"]: row for row in self.ingest_html_jobs() if row["added"]
        }
        new_rows = [row | {"seq": -1 - job_id} for job_id, row in added_by_id.items()]
        raw_adverts = self._rows("raw_adverts") + new_rows
        processed_rows = self._sql("process_page_adverts", raw_adverts=raw_adverts)
        return [row | {"added": row["job_id"] in added_by_id} for row in processed_rows]
