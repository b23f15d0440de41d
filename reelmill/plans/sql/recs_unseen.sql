SELECT * FROM unseen_by_user WHERE rank <= 10
