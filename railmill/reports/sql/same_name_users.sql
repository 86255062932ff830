select * exclude (password_hash), count(*) over (partition by user_name) as accounts_with_name
from registered_users
qualify accounts_with_name >= 2
