"""DuckDB reference SQL defining the expected results of the exact queries in :mod:`cdcflow.queries.insights`."""

CAMPAIGN_AUDIENCE_OVERLAP = """
WITH members AS (SELECT user_id, campaign_id, count(*) OVER (PARTITION BY campaign_id) AS users FROM progress_items)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2"""

CAMPAIGN_AUDIENCE_CLUSTERS = f"""
WITH RECURSIVE strong AS (SELECT * FROM ({CAMPAIGN_AUDIENCE_OVERLAP})
    WHERE shared_users * 10 >= users_a + users_b - shared_users),
links AS (SELECT campaign_a AS origin, campaign_b AS target FROM strong UNION ALL SELECT campaign_b, campaign_a
    FROM strong),
reach AS (SELECT DISTINCT campaign_id, campaign_id AS reached FROM progress_items
          UNION SELECT campaign_id, target FROM reach JOIN links ON origin = reached)
SELECT campaign_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE origin = campaign_id) AS link_count
FROM reach GROUP BY campaign_id"""
