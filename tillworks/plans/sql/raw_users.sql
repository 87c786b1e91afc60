SELECT * FROM src_users
