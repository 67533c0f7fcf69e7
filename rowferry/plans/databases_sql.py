"""DuckDB reference queries for the plans in ``databases``."""

DATABASE_COPY_TABLE = "SELECT * FROM app_users"

DATABASE_SYNC_TABLE = """
    SELECT * FROM users_replica
    UNION ALL SELECT * FROM app_users ANTI JOIN users_replica USING (id)
"""

SOURCE_DIALECT_QUERY = """
    SELECT id, username, title, posts.created_at AS posted_at
    FROM posts JOIN app_users ON id = user_id
    WHERE year(posts.created_at) = year(app_users.created_at)
"""
